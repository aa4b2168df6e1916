SELECT store, dept, week_date, weekly_sales,
    (weekly_sales - avg(weekly_sales) OVER ()) / nullif(stddev_samp(weekly_sales) OVER (), 0) AS z_score
FROM sales
