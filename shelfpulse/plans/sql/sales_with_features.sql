SELECT store, week_date, dept, weekly_sales, is_holiday_sales, temperature, fuel_price,
    markdown1, markdown2, markdown3, markdown4, markdown5,
    cpi, unemployment, is_holiday AS is_holiday_features
FROM merged
