-- The tables that the SQL statements of all queries may use.
WITH date_texts AS (
    SELECT date_text FROM dept_sales
    UNION SELECT date_text FROM store_features
    UNION SELECT date_text FROM sales_reports
),
calendar AS (
    SELECT date_text, try_strptime(date_text, '%d/%m/%Y')::DATE AS week_date
    FROM date_texts
    WHERE regexp_full_match(date_text, '\d{1,2}/\d{1,2}/\d{4}') AND date_text NOT LIKE '%/0000'
),
sales AS (
    SELECT store, dept, week_date, weekly_sales, is_holiday
    FROM dept_sales LEFT JOIN calendar USING (date_text)
),
features AS (
    SELECT store, week_date, temperature, fuel_price,
        CASE
            WHEN regexp_full_match(COLUMNS('markdown.'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(COLUMNS('markdown.') AS DOUBLE))
            THEN try_cast(COLUMNS('markdown.') AS DOUBLE)
        END AS "\0",
        cpi, unemployment, is_holiday
    FROM store_features LEFT JOIN calendar USING (date_text)
),
promotions AS (
    SELECT *,
        coalesce(list_sum(markdowns::DECIMAL(38, 6)[]), 0)::DOUBLE AS markdown_total,
        len([amount FOR amount IN markdowns IF amount > 0]) AS markdown_active_count
    FROM (SELECT *, [markdown1, markdown2, markdown3, markdown4, markdown5] AS markdowns FROM features)
),
merged AS (
    SELECT s.store, dept, s.week_date, weekly_sales, s.is_holiday AS is_holiday_sales,
        temperature, fuel_price, markdown1, markdown2, markdown3, markdown4, markdown5,
        cpi, unemployment, f.is_holiday, store_type, store_size,
        f.store IS NOT NULL AS has_features,
        t.store IS NOT NULL AS has_store,
        coalesce(f.markdown_total, 0) AS markdown_total,
        coalesce(f.markdown_active_count, 0) AS markdown_active_count,
        coalesce(f.markdown_total, 0) > 0 AS markdown_active_flag
    FROM sales s
    LEFT JOIN promotions f ON f.store = s.store AND f.week_date = s.week_date
    LEFT JOIN stores t ON t.store = s.store
),
retail AS (
    SELECT store, dept, week_date, weekly_sales, temperature, fuel_price,
        markdown1, markdown2, markdown3, markdown4, markdown5,
        cpi, unemployment, is_holiday, store_type, store_size
    FROM merged
),
dated_sales AS (
    SELECT * FROM sales WHERE store IS NOT NULL AND dept IS NOT NULL AND week_date IS NOT NULL
),
gaps AS (
    SELECT store, dept, week_date,
        week_date - lag(week_date) OVER (PARTITION BY store, dept ORDER BY week_date) AS gap_days
    FROM dated_sales
),
pair_totals AS (
    SELECT store, dept, week_date, sum(weekly_sales::DECIMAL(38, 6))::DOUBLE AS weekly_sales
    FROM dated_sales
    GROUP BY ALL
),
series AS (SELECT * FROM pair_totals WHERE weekly_sales IS NOT NULL),
dept_totals AS (
    SELECT dept, week_date, coalesce(sum(weekly_sales::DECIMAL(38, 6)), 0)::DOUBLE AS total_sales
    FROM sales
    WHERE dept IS NOT NULL AND week_date IS NOT NULL
    GROUP BY ALL
),
dept_indexes AS (
    SELECT *,
        total_sales / nullif(avg(total_sales::DECIMAL(38, 6)) OVER (PARTITION BY dept), 0) AS sales_index
    FROM dept_totals
),
dept_figures AS (
    SELECT dept, count(weekly_sales) AS dept_weeks, avg(weekly_sales::DECIMAL(38, 6)) AS mean_sales,
        median(weekly_sales) AS median_sales, stddev_samp(weekly_sales) AS std_sales,
        coalesce(sum(weekly_sales), 0) AS total_sales, std_sales / nullif(mean_sales, 0) AS cv_sales
    FROM dept_sales
    WHERE dept IS NOT NULL
    GROUP BY dept
),
dept_roles AS (
    SELECT 'top_' || row_number() OVER strongest_first AS role, dept, mean_sales
    FROM dept_figures
    WINDOW strongest_first AS (ORDER BY mean_sales DESC NULLS LAST, dept)
    QUALIFY row_number() OVER strongest_first <= 3
    UNION ALL
    SELECT 'bottom_1', dept, mean_sales
    FROM dept_figures
    QUALIFY row_number() OVER (ORDER BY mean_sales DESC NULLS LAST, dept) = count(*) OVER ()
),
store_figures AS (
    SELECT store, count(weekly_sales) AS n_sales, avg(weekly_sales::DECIMAL(38, 6)) AS mean_sales,
        stddev_samp(weekly_sales) AS std_sales, std_sales / nullif(mean_sales, 0) AS cv_sales
    FROM dept_sales
    WHERE store IS NOT NULL
    GROUP BY store
),
sized_stores AS (
    SELECT store, store_size
    FROM stores
    WHERE store_size IS NOT NULL AND store IN (SELECT store FROM dept_sales)
),
size_bins AS (
    SELECT row_number() OVER rising AS size_bin, edge AS lower_size, lead(edge) OVER rising AS upper_size
    FROM (
        SELECT DISTINCT round(unnest(quantile_cont(store_size, [0, 0.2, 0.4, 0.6, 0.8, 1])), 6) AS edge
        FROM sized_stores
    )
    WINDOW rising AS (ORDER BY edge)
    QUALIFY upper_size IS NOT NULL
),
binned_stores AS (
    SELECT *
    FROM sized_stores
    LEFT JOIN size_bins ON store_size <= upper_size AND (store_size > lower_size OR size_bin = 1)
),
pairs AS MATERIALIZED (
    SELECT store, dept, count(weekly_sales) AS n_weeks, avg(weekly_sales::DECIMAL(38, 6)) AS mean_sales,
        median(weekly_sales) AS median_sales, stddev_samp(weekly_sales) AS std_sales,
        coalesce(sum(weekly_sales::DECIMAL(38, 6)), 0)::DOUBLE AS total_sales,
        round(std_sales / nullif(mean_sales, 0), 11) AS cv_sales
    FROM dept_sales
    WHERE store IS NOT NULL AND dept IS NOT NULL
    GROUP BY store, dept
),
quadrants AS (
    SELECT *,
        if(mean_sales >= quantile_cont(mean_sales, 0.75) OVER (), 'High volume', 'Low/Medium volume')
            AS volume_bucket,
        if(cv_sales >= quantile_cont(cv_sales, 0.75) OVER (), 'Volatile', 'Stable/Moderate')
            AS stability_bucket,
        volume_bucket || ' × ' || stability_bucket AS quadrant
    FROM pairs
),
distances AS (
    SELECT *,
        abs(mean_sales - median(mean_sales) OVER own) + abs(cv_sales - median(cv_sales) OVER own)
            AS distance
    FROM quadrants
    WINDOW own AS (PARTITION BY quadrant)
),
representatives AS (
    SELECT *
    FROM (SELECT *, min(distance) OVER (PARTITION BY quadrant) AS least_distance FROM distances)
    WHERE least_distance IS NULL OR distance <= least_distance + 0.000001
    QUALIFY row_number() OVER (PARTITION BY quadrant ORDER BY store, dept) = 1
),
tiers AS (
    SELECT * EXCLUDE (median_sales),
        CASE
            WHEN cv_sales IS NULL THEN 'Unknown'
            WHEN cv_sales <= quantile_cont(cv_sales, 0.33) OVER () THEN 'Stable'
            WHEN cv_sales <= quantile_cont(cv_sales, 0.66) OVER () THEN 'Semi-Volatile'
            ELSE 'Highly Volatile'
        END AS stability_tier
    FROM pairs
    WHERE n_weeks >= 12
),
high_impact AS (
    SELECT *
    FROM tiers
    QUALIFY stability_tier = 'Highly Volatile' AND mean_sales >= quantile_cont(mean_sales, 0.75) OVER ()
),
reports AS (SELECT * FROM sales_reports LEFT JOIN calendar USING (date_text)),
usable_reports AS (
    SELECT DISTINCT report_id, reported_at, store, dept, week_date, weekly_sales, is_holiday
    FROM reports
    WHERE store IS NOT NULL AND dept IS NOT NULL AND week_date IS NOT NULL AND weekly_sales IS NOT NULL
),
standing AS (
    SELECT *
    FROM usable_reports
    QUALIFY row_number() OVER (
        PARTITION BY store, dept, week_date ORDER BY reported_at DESC, report_id DESC
    ) = 1
),
upserted AS (
    SELECT *, NULL::BIGINT AS report_id FROM sales ANTI JOIN standing USING (store, dept, week_date)
    UNION ALL
    SELECT store, dept, week_date, weekly_sales, is_holiday, report_id FROM standing
),
csv_fields AS (
    SELECT file_path, line_no,
        [
            if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(text || ',', '((?:"[^"]*"|[^",])*),', 1)
        ] AS fields
    FROM (SELECT *, if(line_no = 1, regexp_replace(line, '^\x{FEFF}', ''), line) AS text FROM csv_lines)
    WHERE line <> '' AND len(regexp_extract_all(line, '"')) % 2 = 0
),
-- One row per field of each well-formed data line, under its header if that occurs only once.
csv_cells AS (
    SELECT file_path, line_no, header, text,
        if(regexp_full_match(text, ' *[+-]?\d+ *'), try_cast(text AS BIGINT), NULL) AS whole,
        if(
            regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(text AS DOUBLE)),
            try_cast(text AS DOUBLE), NULL
        ) AS number,
        if(
            regexp_full_match(text, '\d{1,2}/\d{1,2}/\d{4}') AND text NOT LIKE '%/0000',
            try_strptime(text, '%d/%m/%Y')::DATE, NULL
        ) AS day,
        CASE lower(text) WHEN 'true' THEN true WHEN 'false' THEN false END AS flag
    FROM (
        SELECT d.file_path, d.line_no, unnest(h.fields) AS header,
            nullif(nullif(unnest(d.fields), ''), 'NA') AS text
        FROM csv_fields d
        JOIN csv_fields h ON h.file_path = d.file_path AND h.line_no = 1
        WHERE d.line_no <> 1 AND len(d.fields) = len(h.fields)
    )
    QUALIFY count(*) OVER (PARTITION BY file_path, line_no, header) = 1
),
csv_sales AS (
    SELECT file_path, line_no,
        max(whole) FILTER (header = 'Store') AS store,
        max(whole) FILTER (header = 'Dept') AS dept,
        max(day) FILTER (header = 'Date') AS week_date,
        max(number) FILTER (header = 'Weekly_Sales') AS weekly_sales,
        max(flag) FILTER (header = 'IsHoliday') AS is_holiday
    FROM csv_cells
    WHERE file_path LIKE 'sales/%' AND header IN ('Store', 'Dept', 'Date', 'Weekly_Sales', 'IsHoliday')
    GROUP BY file_path, line_no
    HAVING count(*) = 5 AND count(text) = count(
        CASE header
            WHEN 'Date' THEN day::TEXT WHEN 'Weekly_Sales' THEN number::TEXT
            WHEN 'IsHoliday' THEN flag::TEXT ELSE whole::TEXT
        END
    )
),
csv_features AS (
    SELECT file_path, line_no,
        max(whole) FILTER (header = 'Store') AS store,
        max(day) FILTER (header = 'Date') AS week_date,
        max(number) FILTER (header = 'Temperature') AS temperature,
        max(number) FILTER (header = 'Fuel_Price') AS fuel_price,
        max(number) FILTER (header = 'MarkDown1') AS markdown1,
        max(number) FILTER (header = 'MarkDown2') AS markdown2,
        max(number) FILTER (header = 'MarkDown3') AS markdown3,
        max(number) FILTER (header = 'MarkDown4') AS markdown4,
        max(number) FILTER (header = 'MarkDown5') AS markdown5,
        max(number) FILTER (header = 'CPI') AS cpi,
        max(number) FILTER (header = 'Unemployment') AS unemployment,
        max(flag) FILTER (header = 'IsHoliday') AS is_holiday
    FROM csv_cells
    WHERE file_path LIKE 'features/%'
        AND header SIMILAR TO 'Store|Date|Temperature|Fuel_Price|MarkDown[1-5]|CPI|Unemployment|IsHoliday'
    GROUP BY file_path, line_no
    HAVING count(*) = 12 AND count(text) = count(
        CASE
            WHEN header = 'Store' THEN whole::TEXT WHEN header = 'Date' THEN day::TEXT
            WHEN header = 'IsHoliday' THEN flag::TEXT WHEN header LIKE 'MarkDown_' THEN text
            ELSE number::TEXT
        END
    )
),
csv_stores AS (
    SELECT file_path, line_no,
        max(whole) FILTER (header = 'Store') AS store,
        max(text) FILTER (header = 'Type') AS store_type,
        max(whole) FILTER (header = 'Size') AS store_size
    FROM csv_cells
    WHERE file_path LIKE 'stores/%' AND header IN ('Store', 'Type', 'Size')
    GROUP BY file_path, line_no
    HAVING count(*) = 3 AND count(text) = count(if(header = 'Type', text, whole::TEXT))
)
