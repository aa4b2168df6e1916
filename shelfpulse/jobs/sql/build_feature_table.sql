WITH conditions AS (
    SELECT store, week_date, avg(COLUMNS('temperature|fuel_price|cpi|unemployment')),
        bool_or(is_holiday) AS is_holiday, avg(coalesce(COLUMNS('markdown.'), 0))
    FROM features
    GROUP BY store, week_date
)
SELECT store, dept, week_date, weekly_sales,
    (SELECT weekly_sales FROM series e
        WHERE (e.store, e.dept, e.week_date + 7) = (s.store, s.dept, s.week_date)) AS lag_1w,
    (SELECT weekly_sales FROM series e
        WHERE (e.store, e.dept, e.week_date + 364) = (s.store, s.dept, s.week_date)) AS lag_52w,
    avg(weekly_sales) OVER (in_time ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS prior_mean_4w,
    avg(weekly_sales) OVER (in_time ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS prior_mean_8w,
    week_date - lag(week_date) OVER in_time AS gap_days,
    year(week_date) AS calendar_year, month(week_date) AS month_of_year,
    week(week_date) AS week_of_year,
    temperature, fuel_price, cpi, unemployment, is_holiday,
    coalesce(COLUMNS('markdown\d'), 0) AS "\0",
    coalesce(markdown1 + markdown2 + markdown3 + markdown4 + markdown5, 0) AS markdown_total,
    store_type, store_size
FROM series s LEFT JOIN conditions USING (store, week_date) LEFT JOIN stores USING (store)
WINDOW in_time AS (PARTITION BY store, dept ORDER BY week_date)
