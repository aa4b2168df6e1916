SELECT quadrant, store, dept, n_weeks, mean_sales, std_sales, cv_sales FROM representatives
