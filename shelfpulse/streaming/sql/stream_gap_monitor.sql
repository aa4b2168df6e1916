SELECT store, dept, week_date,
    lag(week_date) OVER (PARTITION BY store, dept ORDER BY week_date) AS previous_date,
    week_date - previous_date AS gap_days
FROM (
    SELECT store, dept, week_date, bool_or(is_reported) AS is_reported
    FROM (
        SELECT store, dept, week_date, true AS is_reported FROM reports
        UNION ALL SELECT store, dept, week_date, false FROM sales
    )
    WHERE store IS NOT NULL AND dept IS NOT NULL AND week_date IS NOT NULL
    GROUP BY ALL
)
QUALIFY is_reported AND gap_days <> 7
