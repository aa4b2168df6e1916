SELECT quadrant_no::BIGINT AS quadrant_no, quadrant, nullif(count(store), 0) AS pair_count
FROM (
    VALUES (1, 'High volume × Volatile'), (2, 'High volume × Stable/Moderate'),
        (3, 'Low/Medium volume × Volatile'), (4, 'Low/Medium volume × Stable/Moderate')
) layout(quadrant_no, quadrant)
LEFT JOIN quadrants USING (quadrant)
GROUP BY ALL
