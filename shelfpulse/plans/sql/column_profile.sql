WITH counted AS (
    SELECT 'dept_sales' AS table_name, count(*) AS n_rows,
        ['store', 'dept', 'date_text', 'weekly_sales', 'is_holiday'] AS names,
        ['bigint', 'bigint', 'string', 'double', 'boolean'] AS types,
        [count(store), count(dept), count(date_text), count(weekly_sales), count(is_holiday)] AS counts
    FROM dept_sales
    UNION ALL
    SELECT 'store_features', count(*),
        ['store', 'date_text', 'temperature', 'fuel_price', 'markdown1', 'markdown2', 'markdown3',
            'markdown4', 'markdown5', 'cpi', 'unemployment', 'is_holiday'],
        ['bigint', 'string', 'double', 'double', 'string', 'string', 'string',
            'string', 'string', 'double', 'double', 'boolean'],
        [count(store), count(date_text), count(temperature), count(fuel_price), count(markdown1),
            count(markdown2), count(markdown3), count(markdown4), count(markdown5), count(cpi),
            count(unemployment), count(is_holiday)]
    FROM store_features
    UNION ALL
    SELECT 'stores', count(*), ['store', 'store_type', 'store_size'], ['bigint', 'string', 'bigint'],
        [count(store), count(store_type), count(store_size)]
    FROM stores
    UNION ALL
    SELECT 'retail', count(*),
        ['store', 'dept', 'week_date', 'weekly_sales', 'temperature', 'fuel_price', 'markdown1',
            'markdown2', 'markdown3', 'markdown4', 'markdown5', 'cpi', 'unemployment', 'is_holiday',
            'store_type', 'store_size'],
        ['bigint', 'bigint', 'date', 'double', 'double', 'double', 'double',
            'double', 'double', 'double', 'double', 'double', 'double', 'boolean',
            'string', 'bigint'],
        [count(store), count(dept), count(week_date), count(weekly_sales), count(temperature),
            count(fuel_price), count(markdown1), count(markdown2), count(markdown3), count(markdown4),
            count(markdown5), count(cpi), count(unemployment), count(is_holiday), count(store_type),
            count(store_size)]
    FROM retail
)
SELECT table_name, unnest(range(len(names))) AS column_no, unnest(names) AS column_name,
    unnest(types) AS data_type, n_rows, unnest(counts) AS n_non_null
FROM counted
