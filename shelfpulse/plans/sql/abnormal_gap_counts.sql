SELECT store, dept, gap_days, count(*) AS n_gaps,
    CASE WHEN row_number() OVER frequent_first <= 10 THEN row_number() OVER frequent_first END AS top_rank
FROM gaps
WHERE gap_days <> 7
GROUP BY store, dept, gap_days
WINDOW frequent_first AS (ORDER BY count(*) DESC, store, dept, gap_days)
