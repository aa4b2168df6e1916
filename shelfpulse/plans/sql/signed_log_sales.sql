SELECT store, dept, week_date, weekly_sales, sign(weekly_sales) * ln(1 + abs(weekly_sales)) AS signed_log
FROM sales
WHERE weekly_sales IS NOT NULL
