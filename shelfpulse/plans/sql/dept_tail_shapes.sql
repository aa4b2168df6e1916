SELECT dept, count(x) AS n_sales,
    CASE WHEN n_sales >= 3 THEN if(min(x) = max(x), 0, skewness(x)) END AS skewness,
    CASE WHEN n_sales >= 4 THEN if(min(x) = max(x), 0, kurtosis(x)) END AS kurtosis
FROM (SELECT dept, weekly_sales AS x FROM dept_sales WHERE dept IS NOT NULL)
GROUP BY dept
