SELECT dept, week_date, count(*) AS n_stores, sum(weekly_sales) AS total_sales FROM standing GROUP BY ALL
