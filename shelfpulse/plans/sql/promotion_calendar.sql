SELECT week_date, count(*) AS n_rows, count(*) FILTER (markdown_total > 0) AS n_promoted
FROM promotions
WHERE week_date IS NOT NULL
GROUP BY week_date
