WITH totals AS (
    SELECT dept, week_date, sum(weekly_sales::DECIMAL(38, 6))::DOUBLE AS total
    FROM sales
    WHERE dept IS NOT NULL AND week_date IS NOT NULL AND weekly_sales IS NOT NULL
    GROUP BY ALL
)
SELECT a.dept AS dept_a, b.dept AS dept_b, count(*) AS n_weeks,
    CASE WHEN min(a.total) < max(a.total) AND min(b.total) < max(b.total)
        THEN corr(a.total, b.total)
    END AS correlation
FROM totals a JOIN totals b ON a.week_date = b.week_date AND a.dept < b.dept
GROUP BY dept_a, dept_b
HAVING n_weeks >= 12
