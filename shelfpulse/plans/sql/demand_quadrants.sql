SELECT store, dept, n_weeks, mean_sales, cv_sales, volume_bucket, stability_bucket, quadrant
FROM quadrants
