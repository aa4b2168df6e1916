SELECT store, dept, week_date, weekly_sales FROM merged WHERE is_holiday
