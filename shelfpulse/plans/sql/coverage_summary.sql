SELECT count(*) AS n_rows, count(DISTINCT store) AS n_stores, count(DISTINCT dept) AS n_depts,
    min(week_date) AS first_week, max(week_date) AS last_week
FROM sales
