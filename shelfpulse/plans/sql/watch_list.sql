SELECT 'high impact' AS reason, store, dept, mean_sales, cv_sales FROM high_impact
UNION ALL
SELECT 'net returns', store, dept, mean_sales, cv_sales FROM tiers WHERE mean_sales < 0
