SELECT week_date,
    (SELECT dept FROM dept_roles WHERE role = 'top_1') AS top_1_dept,
    max(sales_index) FILTER (role = 'top_1') AS top_1_index,
    (SELECT dept FROM dept_roles WHERE role = 'top_2') AS top_2_dept,
    max(sales_index) FILTER (role = 'top_2') AS top_2_index,
    (SELECT dept FROM dept_roles WHERE role = 'top_3') AS top_3_dept,
    max(sales_index) FILTER (role = 'top_3') AS top_3_index,
    (SELECT dept FROM dept_roles WHERE role = 'bottom_1') AS bottom_1_dept,
    max(sales_index) FILTER (role = 'bottom_1') AS bottom_1_index
FROM dept_roles JOIN dept_indexes USING (dept)
GROUP BY week_date
