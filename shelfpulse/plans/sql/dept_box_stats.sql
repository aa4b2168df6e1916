WITH amounts AS (SELECT dept, weekly_sales AS x FROM dept_sales WHERE dept IS NOT NULL),
boxes AS (
    SELECT dept, count(*) AS n_sales, quantile_cont(x, 0.25) AS q25, median(x) AS median_sales,
        quantile_cont(x, 0.75) AS q75,
        round(q25 - 1.5 * (q75 - q25), 6) AS low, round(q75 + 1.5 * (q75 - q25), 6) AS high
    FROM amounts
    WHERE x IS NOT NULL
    GROUP BY dept
)
SELECT dept, n_sales, q25, median_sales, q75,
    least(min(x) FILTER (round(x, 6) >= low), q25) AS whisker_low,
    greatest(max(x) FILTER (round(x, 6) <= high), q75) AS whisker_high,
    count(*) FILTER (round(x, 6) NOT BETWEEN low AND high) AS n_outliers
FROM boxes JOIN amounts USING (dept)
GROUP BY dept, n_sales, q25, median_sales, q75
