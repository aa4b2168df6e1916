SELECT week_date,
    max(total_sales) FILTER (role = 'top_1') AS top_1,
    max(total_sales) FILTER (role = 'top_2') AS top_2,
    max(total_sales) FILTER (role = 'top_3') AS top_3,
    max(total_sales) FILTER (role = 'bottom_1') AS bottom_1
FROM dept_roles JOIN dept_totals USING (dept)
GROUP BY week_date
