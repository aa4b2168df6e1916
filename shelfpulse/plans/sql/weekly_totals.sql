SELECT week_date, coalesce(sum(weekly_sales), 0) AS total_sales
FROM sales
WHERE week_date IS NOT NULL
GROUP BY week_date
