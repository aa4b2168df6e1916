SELECT * FROM sales LEFT JOIN stores USING (store)
