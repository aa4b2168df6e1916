SELECT * FROM dept_totals WHERE dept IN (SELECT dept FROM dept_roles)
