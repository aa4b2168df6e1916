WITH yearly AS MATERIALIZED (
    SELECT store, dept, year(week_date) AS year,
        round(stddev_samp(weekly_sales) / nullif(avg(weekly_sales::DECIMAL(38, 6)), 0), 11) AS cv
    FROM dated_sales
    GROUP BY ALL
    HAVING count(weekly_sales) >= 12
),
tiered AS (
    SELECT *,
        CASE
            WHEN cv IS NULL THEN 'Unknown'
            WHEN cv <= quantile_cont(cv, 0.33) OVER (PARTITION BY year) THEN 'Stable'
            WHEN cv <= quantile_cont(cv, 0.66) OVER (PARTITION BY year) THEN 'Semi-Volatile'
            ELSE 'Highly Volatile'
        END AS tier
    FROM yearly
)
SELECT a.year AS from_year, a.tier AS from_tier, b.tier AS to_tier, count(*) AS pair_count,
    count(*) / sum(count(*)) OVER (PARTITION BY a.year, a.tier) AS share
FROM tiered a JOIN tiered b ON a.store = b.store AND a.dept = b.dept AND b.year = a.year + 1
GROUP BY a.year, a.tier, b.tier
