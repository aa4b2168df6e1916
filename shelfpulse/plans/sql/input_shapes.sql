SELECT 'dept_sales' AS table_name, count(*) AS n_rows, 5::BIGINT AS n_columns FROM dept_sales
UNION ALL SELECT 'store_features', count(*), 12 FROM store_features
UNION ALL SELECT 'stores', count(*), 3 FROM stores
