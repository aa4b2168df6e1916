SELECT *,
    weekly_sales / coalesce(nullif(avg(weekly_sales::DECIMAL(38, 6)) OVER (PARTITION BY label), 0), 1)
        AS sales_index
FROM (
    SELECT store, dept, week_date, format('S{}-D{} ({})', store, dept, quadrant) AS label,
        coalesce(weekly_sales, 0) AS weekly_sales
    FROM pair_totals JOIN representatives USING (store, dept)
)
