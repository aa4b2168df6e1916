SELECT *, year(week_date) AS year, month(week_date) AS month_of_year, week(week_date) AS week_of_year
FROM sales
