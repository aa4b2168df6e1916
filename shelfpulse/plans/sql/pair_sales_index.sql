SELECT *,
    weekly_sales
        / coalesce(nullif(avg(weekly_sales::DECIMAL(38, 6)) OVER (PARTITION BY store, dept), 0), 1)
        AS sales_index
FROM (SELECT * REPLACE (coalesce(weekly_sales, 0) AS weekly_sales) FROM pair_totals)
