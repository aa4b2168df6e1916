WITH required AS (
    SELECT DISTINCT file_path,
        unnest(CASE
            WHEN file_path LIKE 'sales/%' THEN ['Store', 'Dept', 'Date', 'Weekly_Sales', 'IsHoliday']
            WHEN file_path LIKE 'stores/%' THEN ['Store', 'Type', 'Size']
            WHEN file_path LIKE 'features/%' THEN [
                'Store', 'Date', 'Temperature', 'Fuel_Price', 'MarkDown1', 'MarkDown2', 'MarkDown3',
                'MarkDown4', 'MarkDown5', 'CPI', 'Unemployment', 'IsHoliday'
            ]
        END) AS column_name
    FROM csv_lines
)
SELECT file_path, column_name, list_position(fields, column_name) IS NOT NULL AS is_present,
    list_position(fields, column_name)::BIGINT - 1 AS column_no
FROM required LEFT JOIN (SELECT * FROM csv_fields WHERE line_no = 1) USING (file_path)
