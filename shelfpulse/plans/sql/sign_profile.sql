SELECT 'negative' AS sign, count(*) FILTER (weekly_sales < 0) AS n_rows,
    100 * n_rows / nullif(count(*), 0) AS pct
FROM dept_sales
UNION ALL
SELECT 'zero', count(*) FILTER (weekly_sales = 0) AS n_rows, 100 * n_rows / nullif(count(*), 0)
FROM dept_sales
