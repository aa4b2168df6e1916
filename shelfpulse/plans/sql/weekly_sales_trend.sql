SELECT *,
    avg(total_sales) OVER (ORDER BY week_date ROWS 3 PRECEDING) AS roll_4w,
    avg(total_sales) OVER (ORDER BY week_date ROWS 7 PRECEDING) AS roll_8w
FROM (
    SELECT week_date, coalesce(sum(weekly_sales), 0) AS total_sales
    FROM sales
    WHERE week_date IS NOT NULL
    GROUP BY week_date
)
