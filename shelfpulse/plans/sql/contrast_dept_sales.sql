SELECT * FROM sales WHERE dept IN (SELECT dept FROM dept_roles)
