SELECT markdown_active_flag, count(weekly_sales) AS n_sales, avg(weekly_sales) AS mean_sales,
    median(weekly_sales) AS median_sales, stddev_samp(weekly_sales) AS std_sales
FROM merged
GROUP BY markdown_active_flag
