WITH boxes AS (
    SELECT dept,
        quantile_cont(weekly_sales, 0.25) AS q25, quantile_cont(weekly_sales, 0.75) AS q75,
        q25 - 1.5 * (q75 - q25) AS low, q75 + 1.5 * (q75 - q25) AS high
    FROM dept_sales
    GROUP BY dept
)
SELECT store, dept, week_date, weekly_sales,
    if(weekly_sales < low, 'low', 'high') AS side, if(weekly_sales < low, low, high) AS fence
FROM sales JOIN boxes USING (dept)
WHERE round(weekly_sales, 6) NOT BETWEEN round(low, 6) AND round(high, 6)
