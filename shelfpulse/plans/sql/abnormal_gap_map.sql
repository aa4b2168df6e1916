SELECT store, dept, sum(n_gaps)::BIGINT AS n_abnormal,
    '{' || string_agg('"' || gap_days || '":' || n_gaps, ',' ORDER BY gap_days) || '}' AS gap_counts
FROM (SELECT store, dept, gap_days, count(*) AS n_gaps FROM gaps WHERE gap_days <> 7 GROUP BY ALL)
GROUP BY store, dept
