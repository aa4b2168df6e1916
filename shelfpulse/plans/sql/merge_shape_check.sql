SELECT 'sales' AS stage, count(*) AS n_rows, 5::BIGINT AS n_columns, 0 AS n_added, 0 AS n_unmatched
FROM sales
UNION ALL
SELECT 'with_features', count(*), 15, count(*) - (SELECT count(*) FROM sales),
    count(*) FILTER (NOT has_features)
FROM merged
UNION ALL
SELECT 'with_stores', count(*), 17, 0, count(*) FILTER (NOT has_store) FROM merged
