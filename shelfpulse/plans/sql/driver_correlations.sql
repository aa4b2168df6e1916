SELECT dept, driver, count(x) AS n_rows,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT weekly_sales) FILTER (x IS NOT NULL) > 1
        THEN corr(x, weekly_sales)
    END AS correlation
FROM merged
UNPIVOT INCLUDE NULLS (x FOR driver IN (temperature, fuel_price, cpi, unemployment, markdown_total))
WHERE dept IS NOT NULL AND weekly_sales IS NOT NULL
GROUP BY dept, driver
