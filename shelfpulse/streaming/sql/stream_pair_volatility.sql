SELECT store, dept, count(*) AS n_weeks, avg(weekly_sales::DECIMAL(38, 6)) AS mean_sales,
    stddev_samp(weekly_sales) AS std_sales, std_sales / nullif(mean_sales, 0) AS cv_sales,
    max(week_date) AS last_week, list_avg(arg_max(weekly_sales, week_date, 4)) AS roll_4w
FROM standing
GROUP BY store, dept
