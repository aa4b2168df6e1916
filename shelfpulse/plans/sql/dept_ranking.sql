SELECT side, row_number() OVER (PARTITION BY side ORDER BY direction * mean_sales, dept) AS rank,
    dept, dept_weeks, mean_sales, total_sales
FROM dept_figures, (VALUES ('top', -1), ('bottom', 1)) sides(side, direction)
QUALIFY rank <= 15
