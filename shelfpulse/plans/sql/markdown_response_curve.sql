WITH kept AS (
    SELECT dept, weekly_sales, round(markdown_total, 2) AS total
    FROM merged
    WHERE dept IS NOT NULL AND weekly_sales IS NOT NULL
),
bands AS (
    SELECT list_distinct([round(cut, 6) FOR cut IN quantile_cont(total, [0.2, 0.4, 0.6, 0.8])]) AS cuts
    FROM kept
    WHERE total > 0
)
SELECT dept, if(total > 0, 1 + len([cut FOR cut IN cuts IF cut < total]), 0) AS band,
    count(*) AS n_sales, avg(total) AS mean_markdown,
    avg(weekly_sales) AS mean_sales, median(weekly_sales) AS median_sales
FROM kept, bands
GROUP BY dept, band
