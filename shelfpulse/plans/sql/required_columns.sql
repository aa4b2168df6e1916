SELECT column_name, true AS is_present, n_values > 0 AS has_values
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM retail) ON COLUMNS(*) INTO NAME column_name VALUE n_values)
