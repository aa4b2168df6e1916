SELECT * EXCLUDE (median_sales) FROM pairs WHERE n_weeks >= 12
