SELECT dimension, segment, count(*) FILTER (promoted) AS n_promo,
    count(*) FILTER (NOT promoted) AS n_no_promo,
    avg(x) FILTER (promoted) / nullif(avg(x::DECIMAL(38, 6)) FILTER (NOT promoted), 0) - 1 AS mean_uplift,
    median(x) FILTER (promoted) / nullif(median(x) FILTER (NOT promoted), 0) - 1 AS median_uplift
FROM (
    SELECT weekly_sales AS x, markdown_active_flag AS promoted,
        unnest(['dept', 'month', 'store_type', 'holiday']) AS dimension,
        unnest([dept::TEXT, month(week_date)::TEXT, store_type, is_holiday::TEXT]) AS segment
    FROM merged
)
WHERE x IS NOT NULL AND segment IS NOT NULL
GROUP BY dimension, segment
