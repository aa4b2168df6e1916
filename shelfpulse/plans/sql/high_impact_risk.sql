SELECT row_number() OVER (ORDER BY mean_sales DESC, cv_sales DESC, store, dept) AS rank,
    store, dept, n_weeks, mean_sales, std_sales, cv_sales, total_sales, stability_tier
FROM high_impact
QUALIFY rank <= 15
