SELECT store, dept, stability_tier, mean_sales, std_sales,
    CASE stability_tier WHEN 'Stable' THEN 1.28 WHEN 'Semi-Volatile' THEN 1.65 ELSE 2.05 END
        * std_sales * sqrt(2) AS safety_stock,
    mean_sales * 2 + safety_stock AS reorder_point
FROM tiers
WHERE mean_sales > 0
