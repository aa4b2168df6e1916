SELECT b.*, count(DISTINCT store) AS n_stores, count(weekly_sales) AS n_sales, avg(weekly_sales) AS mean_sales,
    median(weekly_sales) AS median_sales, stddev_samp(weekly_sales) AS std_sales
FROM size_bins b LEFT JOIN binned_stores USING (size_bin) LEFT JOIN dept_sales USING (store)
GROUP BY ALL
