SELECT 'merged_rows' AS check_name, count(*) AS n_rows FROM retail
UNION ALL SELECT 'unreadable_dates', count(*) FROM retail WHERE week_date IS NULL
UNION ALL SELECT 'holiday_mismatches', count(*) FROM merged
    WHERE (is_holiday = is_holiday_sales) IS NOT TRUE
UNION ALL SELECT 'duplicate_rows', count(*) - count(DISTINCT r) FROM retail r
UNION ALL SELECT 'duplicate_keys', count(*) - count(DISTINCT (store, dept, week_date)) FROM retail
UNION ALL SELECT 'negative_sales', count(*) FROM retail WHERE weekly_sales < 0
UNION ALL SELECT 'zero_sales', count(*) FROM retail WHERE weekly_sales = 0
UNION ALL SELECT 'abnormal_gaps', count(*) FROM (
    SELECT 1
    FROM retail
    WHERE store IS NOT NULL AND dept IS NOT NULL AND week_date IS NOT NULL
    QUALIFY week_date - lag(week_date) OVER (PARTITION BY store, dept ORDER BY week_date) <> 7
)
