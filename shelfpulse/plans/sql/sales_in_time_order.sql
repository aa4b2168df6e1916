SELECT * FROM sales ORDER BY store, dept, week_date
