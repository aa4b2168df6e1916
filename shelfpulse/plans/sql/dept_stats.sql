SELECT * FROM dept_figures
