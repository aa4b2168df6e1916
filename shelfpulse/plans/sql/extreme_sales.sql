SELECT side,
    row_number() OVER (
        PARTITION BY side ORDER BY direction * weekly_sales, store, dept, week_date, is_holiday
    ) AS rank,
    store, dept, week_date, weekly_sales, is_holiday
FROM merged, (VALUES ('highest', -1), ('lowest', 1)) sides(side, direction)
WHERE weekly_sales IS NOT NULL
QUALIFY rank <= 10
