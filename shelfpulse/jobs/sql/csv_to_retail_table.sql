SELECT store, dept, week_date, weekly_sales, temperature, fuel_price,
    markdown1, markdown2, markdown3, markdown4, markdown5,
    cpi, unemployment, f.is_holiday, store_type, store_size
FROM csv_sales LEFT JOIN csv_features f USING (store, week_date) LEFT JOIN csv_stores USING (store)
