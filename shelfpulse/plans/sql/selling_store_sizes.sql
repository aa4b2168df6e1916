SELECT DISTINCT store, store_size FROM dept_sales JOIN stores USING (store)
