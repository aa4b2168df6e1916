SELECT stability_tier, count(*) AS pair_count FROM tiers GROUP BY ALL
