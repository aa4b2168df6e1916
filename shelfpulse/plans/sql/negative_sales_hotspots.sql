SELECT dimension, segment, count(*) AS n_rows,
    count(*) FILTER (weekly_sales < 0) AS n_negative, count(*) FILTER (weekly_sales = 0) AS n_zero,
    n_negative / n_rows AS negative_rate, n_zero / n_rows AS zero_rate,
    coalesce(sum(weekly_sales) FILTER (weekly_sales < 0), 0) AS negative_sales
FROM (
    SELECT 'store' AS dimension, store::TEXT AS segment, weekly_sales FROM sales
    UNION ALL SELECT 'dept', dept::TEXT, weekly_sales FROM sales
    UNION ALL SELECT 'week', week_date::TEXT, weekly_sales FROM sales
)
WHERE segment IS NOT NULL
GROUP BY dimension, segment
