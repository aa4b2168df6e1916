SELECT store_type,
    row_number() OVER (ORDER BY avg(weekly_sales::DECIMAL(38, 6)) DESC NULLS LAST, store_type) AS rank,
    count(weekly_sales) AS n_sales, avg(weekly_sales) AS mean_sales,
    median(weekly_sales) AS median_sales, stddev_samp(weekly_sales) AS std_sales
FROM dept_sales JOIN stores USING (store)
WHERE store_type IS NOT NULL
GROUP BY store_type
