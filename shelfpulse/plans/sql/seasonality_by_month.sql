SELECT month(week_date) AS month_of_year, count(weekly_sales) AS n_sales, avg(weekly_sales) AS mean_sales
FROM sales
WHERE week_date IS NOT NULL
GROUP BY ALL
