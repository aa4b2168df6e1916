SELECT *, total_sales / nullif(sum(total_sales::DECIMAL(38, 6)) OVER (), 0) AS sales_share
FROM (
    SELECT stability_tier, count(*) AS pair_count, avg(cv_sales) AS avg_cv,
        avg(mean_sales) AS avg_mean_sales, sum(total_sales) AS total_sales
    FROM tiers
    GROUP BY stability_tier
)
