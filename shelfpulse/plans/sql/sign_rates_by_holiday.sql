SELECT is_holiday, count(*) AS n_rows,
    count(*) FILTER (weekly_sales < 0) / n_rows AS negative_rate,
    count(*) FILTER (weekly_sales = 0) / n_rows AS zero_rate
FROM merged
WHERE is_holiday IS NOT NULL
GROUP BY is_holiday
