SELECT quadrant, volume_bucket, stability_bucket, count(*) AS pair_count FROM quadrants GROUP BY ALL
