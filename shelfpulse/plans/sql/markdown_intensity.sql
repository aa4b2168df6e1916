SELECT store, dept, week_date, weekly_sales, markdown_total, markdown_active_count, markdown_active_flag
FROM merged
