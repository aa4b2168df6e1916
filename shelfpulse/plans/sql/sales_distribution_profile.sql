SELECT
    unnest(['count', 'mean', 'std', 'min', '1%', '5%', '25%', '50%', '75%', '95%', '99%', 'max',
        'skewness', 'kurtosis']) AS statistic,
    unnest([count(x), avg(x), stddev_samp(x), min(x), quantile_cont(x, 0.01), quantile_cont(x, 0.05),
        quantile_cont(x, 0.25), median(x), quantile_cont(x, 0.75), quantile_cont(x, 0.95),
        quantile_cont(x, 0.99), max(x),
        CASE WHEN count(x) >= 3 THEN if(min(x) = max(x), 0, skewness(x)) END,
        CASE WHEN count(x) >= 4 THEN if(min(x) = max(x), 0, kurtosis(x)) END]) AS value
FROM (SELECT weekly_sales AS x FROM dept_sales)
