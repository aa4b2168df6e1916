WITH counts AS (SELECT gap_days, count(*) AS n_gaps FROM gaps WHERE gap_days IS NOT NULL GROUP BY ALL)
SELECT 'shortest' AS side, rank() OVER (ORDER BY gap_days) AS rank, * FROM counts QUALIFY rank <= 15
UNION ALL
SELECT 'longest', rank() OVER (ORDER BY gap_days DESC) AS rank, * FROM counts QUALIFY rank <= 15
