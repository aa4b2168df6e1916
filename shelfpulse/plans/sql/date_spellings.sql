SELECT date_text, week_date, count(*) AS n_rows
FROM dept_sales LEFT JOIN calendar USING (date_text)
GROUP BY ALL
