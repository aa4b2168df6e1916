WITH sample AS MATERIALIZED (
    SELECT cv_sales AS x FROM store_figures WHERE mean_sales > 0 AND n_sales >= 2
),
span AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM sample
    HAVING count(*) > 0
),
bins AS (
    SELECT bin, low + bin * ((high - low) / 30) AS lower_edge,
        low + (bin + 1) * ((high - low) / 30) AS upper_edge
    FROM span, range(30) numbers(bin)
)
SELECT bin, lower_edge, upper_edge, count(x) AS n_values
FROM bins LEFT JOIN sample ON x >= lower_edge AND x < if(bin = 29, 'infinity', upper_edge)
GROUP BY bin, lower_edge, upper_edge
