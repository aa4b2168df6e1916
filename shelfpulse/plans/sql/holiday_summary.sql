SELECT is_holiday, count(weekly_sales) AS n_sales, avg(weekly_sales) AS mean_sales,
    median(weekly_sales) AS median_sales, stddev_samp(weekly_sales) AS std_sales,
    quantile_cont(weekly_sales, 0.25) AS q25, quantile_cont(weekly_sales, 0.75) AS q75
FROM merged
WHERE is_holiday IS NOT NULL
GROUP BY is_holiday
