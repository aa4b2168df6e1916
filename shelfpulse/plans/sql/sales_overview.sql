SELECT unnest(['count', 'total', 'mean', 'std']) AS statistic,
    unnest([count(x), coalesce(sum(x), 0), avg(x), stddev_samp(x)]) AS value
FROM (SELECT weekly_sales AS x FROM dept_sales)
