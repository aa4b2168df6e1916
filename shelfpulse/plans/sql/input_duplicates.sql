SELECT 'dept_sales' AS table_name, count(*) AS n_rows, count(*) - count(DISTINCT t) AS n_duplicates
FROM dept_sales t
UNION ALL SELECT 'store_features', count(*), count(*) - count(DISTINCT t) FROM store_features t
UNION ALL SELECT 'stores', count(*), count(*) - count(DISTINCT t) FROM stores t
