SELECT now.*, prior.weekly_sales AS prior_sales,
    (now.weekly_sales - prior_sales) / nullif(abs(prior_sales), 0) AS growth
FROM series now
LEFT JOIN series prior
    ON prior.store = now.store AND prior.dept = now.dept AND prior.week_date = now.week_date - 364
