SELECT measure, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
    quantile_cont(x, 0.01) AS p1, quantile_cont(x, 0.05) AS p5, quantile_cont(x, 0.25) AS p25,
    median(x) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95,
    quantile_cont(x, 0.99) AS p99, max(x) AS max,
    CASE WHEN n >= 3 THEN if(min(x) = max(x), 0, skewness(x)) END AS skewness,
    CASE WHEN n >= 4 THEN if(min(x) = max(x), 0, kurtosis(x)) END AS kurtosis
FROM store_features UNPIVOT INCLUDE NULLS (x FOR measure IN (temperature, fuel_price, cpi, unemployment))
GROUP BY measure
