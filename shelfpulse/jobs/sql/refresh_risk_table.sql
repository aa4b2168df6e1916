WITH renewed AS MATERIALIZED (
    SELECT store, dept, count(weekly_sales) AS n_weeks, avg(weekly_sales::DECIMAL(38, 6)) AS mean_sales,
        stddev_samp(weekly_sales) AS std_sales, sum(weekly_sales) AS total_sales,
        round(std_sales / nullif(mean_sales, 0), 11) AS cv_sales, count(report_id) > 0 AS was_reported
    FROM upserted
    WHERE store IS NOT NULL AND dept IS NOT NULL
    GROUP BY store, dept
    HAVING n_weeks >= 12
)
SELECT r.* EXCLUDE (was_reported),
    CASE
        WHEN r.cv_sales IS NULL THEN 'Unknown'
        WHEN r.cv_sales <= quantile_cont(r.cv_sales, 0.33) OVER () THEN 'Stable'
        WHEN r.cv_sales <= quantile_cont(r.cv_sales, 0.66) OVER () THEN 'Semi-Volatile'
        ELSE 'Highly Volatile'
    END AS stability_tier,
    tiers.stability_tier AS previous_tier, was_reported
FROM renewed r LEFT JOIN tiers USING (store, dept)
