SELECT store, lag(week_date) OVER (PARTITION BY store ORDER BY week_date) AS last_open,
    week_date AS reopened, (reopened - last_open) // 7 - 1 AS weeks_closed
FROM (
    SELECT DISTINCT store, week_date
    FROM sales
    WHERE weekly_sales > 0 AND store IS NOT NULL AND week_date IS NOT NULL
)
QUALIFY reopened - last_open >= 14
