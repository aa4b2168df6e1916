WITH summary AS (
    SELECT markdown_active_flag, count(weekly_sales) AS n_sales,
        avg(weekly_sales::DECIMAL(38, 6)) AS mean_sales,
        median(weekly_sales) AS median_sales, stddev_samp(weekly_sales) AS std_sales
    FROM merged
    GROUP BY markdown_active_flag
)
SELECT s.*,
    s.mean_sales / nullif(base.mean_sales, 0) - 1 AS mean_uplift_vs_no_promo,
    s.median_sales / nullif(base.median_sales, 0) - 1 AS median_uplift_vs_no_promo
FROM summary s LEFT JOIN summary base ON NOT base.markdown_active_flag
