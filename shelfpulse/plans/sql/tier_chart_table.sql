SELECT tier_no::BIGINT AS tier_no, stability_tier, nullif(count(store), 0) AS pair_count,
    sum(total_sales) AS total_sales
FROM (VALUES (1, 'Stable'), (2, 'Semi-Volatile'), (3, 'Highly Volatile')) layout(tier_no, stability_tier)
LEFT JOIN tiers USING (stability_tier)
GROUP BY ALL
