WITH forecasts AS (
    SELECT stability_tier, weekly_sales,
        max(weekly_sales) OVER (in_time RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING) AS last_week,
        max(weekly_sales) OVER (in_time RANGE BETWEEN 364 PRECEDING AND 364 PRECEDING) AS last_year,
        avg(weekly_sales) OVER (in_time ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS roll_4w,
        avg(weekly_sales) OVER (in_time ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS roll_8w
    FROM series JOIN tiers USING (store, dept)
    WINDOW in_time AS (PARTITION BY store, dept ORDER BY week_date - DATE '1970-01-01')
)
SELECT stability_tier, method, count(*) AS n_forecasts, avg(abs(forecast - weekly_sales)) AS mae,
    sqrt(avg((forecast - weekly_sales) ** 2)) AS rmse,
    sum(abs(forecast - weekly_sales)) / nullif(sum(abs(weekly_sales)), 0) AS wape
FROM forecasts UNPIVOT (forecast FOR method IN (last_week, last_year, roll_4w, roll_8w))
GROUP BY stability_tier, method
