WITH amounts AS (
    SELECT 'all' AS segment, weekly_sales AS x FROM merged
    UNION ALL
    SELECT if(is_holiday, 'holiday', 'non_holiday'), weekly_sales FROM merged WHERE is_holiday IS NOT NULL
    UNION ALL
    SELECT if(markdown_active_flag, 'promo', 'no_promo'), weekly_sales FROM merged
),
boxes AS (
    SELECT segment, count(*) AS n_sales, quantile_cont(x, 0.25) AS q25, median(x) AS median_sales,
        quantile_cont(x, 0.75) AS q75,
        round(q25 - 1.5 * (q75 - q25), 6) AS low, round(q75 + 1.5 * (q75 - q25), 6) AS high
    FROM amounts
    WHERE x IS NOT NULL
    GROUP BY segment
)
SELECT segment, n_sales, q25, median_sales, q75,
    least(min(x) FILTER (round(x, 6) >= low), q25) AS whisker_low,
    greatest(max(x) FILTER (round(x, 6) <= high), q75) AS whisker_high,
    count(*) FILTER (round(x, 6) NOT BETWEEN low AND high) AS n_outliers
FROM boxes JOIN amounts USING (segment)
GROUP BY segment, n_sales, q25, median_sales, q75
