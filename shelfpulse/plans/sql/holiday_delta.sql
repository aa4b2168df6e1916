SELECT store, dept, week_date, weekly_sales, baseline, weekly_sales - baseline AS delta
FROM merged, (SELECT median(weekly_sales) AS baseline FROM merged WHERE NOT is_holiday)
WHERE is_holiday
