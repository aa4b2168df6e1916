SELECT * FROM dept_roles
