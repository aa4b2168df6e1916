SELECT dept, count(*) AS n_weeks, avg(total_sales::DECIMAL(38, 6)) AS mean_sales,
    stddev_samp(total_sales) AS std_sales, std_sales / nullif(mean_sales, 0) AS cv_sales
FROM dept_totals
GROUP BY dept
