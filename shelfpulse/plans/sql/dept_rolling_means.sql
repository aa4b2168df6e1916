SELECT *,
    avg(total_sales) OVER (in_time ROWS 3 PRECEDING) AS roll_4w,
    avg(total_sales) OVER (in_time ROWS 7 PRECEDING) AS roll_8w
FROM dept_totals
WINDOW in_time AS (PARTITION BY dept ORDER BY week_date)
