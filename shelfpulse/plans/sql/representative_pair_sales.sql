SELECT * FROM sales SEMI JOIN representatives USING (store, dept)
