SELECT store, dept, week_date FROM sales
