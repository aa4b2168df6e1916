SELECT store, dept, count(*) AS n_weeks,
    CASE WHEN min(own) < max(own) AND min(peers) < max(peers) THEN corr(own, peers) END AS correlation
FROM (
    SELECT s.store, s.dept, s.week_date, s.weekly_sales AS own,
        avg(other.weekly_sales::DECIMAL(38, 6)) AS peers
    FROM series s
    JOIN series other ON other.dept = s.dept AND other.week_date = s.week_date AND other.store <> s.store
    GROUP BY ALL
)
GROUP BY store, dept
HAVING n_weeks >= 12
