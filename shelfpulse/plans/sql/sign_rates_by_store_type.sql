SELECT store_type, count(*) AS n_rows,
    count(*) FILTER (weekly_sales < 0) / n_rows AS negative_rate,
    count(*) FILTER (weekly_sales = 0) / n_rows AS zero_rate
FROM dept_sales JOIN stores USING (store)
WHERE store_type IS NOT NULL
GROUP BY store_type
