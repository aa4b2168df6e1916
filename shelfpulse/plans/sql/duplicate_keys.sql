SELECT store, dept, week_date, count(*) AS n_rows, n_rows - 1 AS n_extra,
    n_rows - count(DISTINCT r) AS n_copies
FROM retail r
GROUP BY store, dept, week_date
HAVING n_rows > 1
