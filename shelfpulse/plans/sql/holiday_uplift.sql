WITH summary AS (
    SELECT is_holiday, count(weekly_sales) AS n_sales, avg(weekly_sales::DECIMAL(38, 6)) AS mean_sales,
        median(weekly_sales) AS median_sales, stddev_samp(weekly_sales) AS std_sales,
        quantile_cont(weekly_sales, 0.25) AS q25, quantile_cont(weekly_sales, 0.75) AS q75
    FROM merged
    WHERE is_holiday IS NOT NULL
    GROUP BY is_holiday
)
SELECT s.*,
    s.mean_sales / nullif(base.mean_sales, 0) - 1 AS mean_uplift_vs_nonholiday,
    s.median_sales / nullif(base.median_sales, 0) - 1 AS median_uplift_vs_nonholiday
FROM summary s LEFT JOIN summary base ON NOT base.is_holiday
