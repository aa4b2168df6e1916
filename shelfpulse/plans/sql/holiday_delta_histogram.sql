WITH ordinary AS (SELECT median(weekly_sales) AS baseline FROM merged WHERE NOT is_holiday),
sample AS (SELECT weekly_sales - baseline AS x FROM merged, ordinary WHERE is_holiday AND x IS NOT NULL),
span AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM sample
    HAVING count(*) > 0
),
bins AS (
    SELECT bin, low + bin * ((high - low) / 50) AS lower_edge,
        low + (bin + 1) * ((high - low) / 50) AS upper_edge
    FROM span, range(50) numbers(bin)
)
SELECT bin, lower_edge, upper_edge, count(x) AS n_values, (SELECT baseline FROM ordinary) AS baseline
FROM bins LEFT JOIN sample ON x >= lower_edge AND x < if(bin = 49, 'infinity', upper_edge)
GROUP BY bin, lower_edge, upper_edge
