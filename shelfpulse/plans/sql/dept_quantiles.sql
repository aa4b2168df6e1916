SELECT dept, count(x) AS n_sales, quantile_cont(x, 0.01) AS p1, quantile_cont(x, 0.05) AS p5,
    quantile_cont(x, 0.25) AS p25, median(x) AS p50, quantile_cont(x, 0.75) AS p75,
    quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99
FROM (SELECT dept, weekly_sales AS x FROM dept_sales WHERE dept IS NOT NULL)
GROUP BY dept
