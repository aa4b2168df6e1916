SELECT gap_days, count(*) AS n_gaps,
    rank() OVER (ORDER BY gap_days) <= 20 AS among_shortest,
    rank() OVER (ORDER BY gap_days DESC) <= 20 AS among_longest
FROM gaps
WHERE gap_days IS NOT NULL
GROUP BY gap_days
