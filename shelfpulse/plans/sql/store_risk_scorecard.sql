SELECT store, store_type, store_size, count(*) AS pair_count,
    count(*) FILTER (t.stability_tier = 'Highly Volatile') AS n_highly_volatile,
    count(h.n_weeks) AS n_high_impact, sum(t.total_sales) AS total_sales,
    coalesce(sum(t.total_sales) FILTER (t.stability_tier = 'Highly Volatile'), 0)
        / nullif(sum(t.total_sales::DECIMAL(38, 6)), 0) AS volatile_share
FROM tiers t LEFT JOIN high_impact h USING (store, dept) LEFT JOIN stores USING (store)
GROUP BY store, store_type, store_size
