WITH stepped AS (
    SELECT *, week_date - lag(week_date) OVER (PARTITION BY store, dept ORDER BY week_date) AS step
    FROM pair_totals
),
runs AS (
    SELECT *,
        count(*) FILTER (step IS DISTINCT FROM 7) OVER (PARTITION BY store, dept ORDER BY week_date) AS run
    FROM stepped
)
SELECT store, dept, min(week_date) AS first_week, max(week_date) AS last_week, count(*) AS n_dates,
    1 + round((last_week - first_week) / 7)::BIGINT AS expected_weeks,
    n_dates / expected_weeks AS coverage, max(step) AS longest_gap_days, max(run_length) AS longest_run
FROM (SELECT *, count(*) OVER (PARTITION BY store, dept, run) AS run_length FROM runs)
GROUP BY store, dept
