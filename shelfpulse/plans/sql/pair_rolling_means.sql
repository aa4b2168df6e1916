SELECT *,
    avg(weekly_sales) OVER (in_time ROWS 3 PRECEDING) AS roll_4w,
    avg(weekly_sales) OVER (in_time ROWS 7 PRECEDING) AS roll_8w
FROM series
WINDOW in_time AS (PARTITION BY store, dept ORDER BY week_date)
