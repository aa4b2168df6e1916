SELECT row_number() OVER (ORDER BY store, dept, week_date, weekly_sales) AS rank,
    store, dept, week_date, weekly_sales
FROM sales
QUALIFY rank <= 5
