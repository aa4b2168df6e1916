SELECT * FROM dept_indexes
