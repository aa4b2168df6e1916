SELECT row_number() OVER (ORDER BY weekly_sales, store, dept, week_date, is_holiday) AS rank,
    store, dept, week_date, weekly_sales, is_holiday
FROM merged
WHERE weekly_sales IS NOT NULL
QUALIFY rank <= 10
