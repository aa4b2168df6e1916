SELECT store, dept, mean_sales, stability_tier AS signed_tier,
    CASE
        WHEN cv_sales IS NULL THEN 'Unknown'
        WHEN abs(cv_sales) <= quantile_cont(abs(cv_sales), 0.33) OVER () THEN 'Stable'
        WHEN abs(cv_sales) <= quantile_cont(abs(cv_sales), 0.66) OVER () THEN 'Semi-Volatile'
        ELSE 'Highly Volatile'
    END AS abs_tier,
    CASE
        WHEN mean_sales <= 0 THEN NULL
        WHEN cv_sales <= quantile_cont(cv_sales, 0.33) OVER same_sign THEN 'Stable'
        WHEN cv_sales <= quantile_cont(cv_sales, 0.66) OVER same_sign THEN 'Semi-Volatile'
        ELSE 'Highly Volatile'
    END AS positive_tier
FROM tiers
WINDOW same_sign AS (PARTITION BY mean_sales > 0)
