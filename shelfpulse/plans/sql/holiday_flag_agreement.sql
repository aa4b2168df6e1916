SELECT count(*) AS n_rows,
    count(*) FILTER (is_holiday = is_holiday_sales) AS n_equal,
    count(*) FILTER (is_holiday <> is_holiday_sales) AS n_different,
    count(*) FILTER (is_holiday IS NULL OR is_holiday_sales IS NULL) AS n_undecided,
    n_equal = n_rows AS is_identical
FROM merged
