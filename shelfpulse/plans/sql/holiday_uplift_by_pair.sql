SELECT store, dept, count(*) FILTER (is_holiday) AS n_holiday,
    count(*) FILTER (NOT is_holiday) AS n_nonholiday,
    avg(weekly_sales) FILTER (is_holiday)
        / nullif(avg(weekly_sales::DECIMAL(38, 6)) FILTER (NOT is_holiday), 0) - 1 AS mean_uplift,
    median(weekly_sales) FILTER (is_holiday)
        / nullif(median(weekly_sales) FILTER (NOT is_holiday), 0) - 1 AS median_uplift
FROM merged
WHERE dept IS NOT NULL AND weekly_sales IS NOT NULL
GROUP BY store, dept
HAVING n_holiday > 0 AND n_nonholiday > 0
