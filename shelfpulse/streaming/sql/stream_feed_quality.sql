SELECT report_day, count(*) AS n_deliveries, count(DISTINCT report_id) AS n_reports,
    count(DISTINCT report_id) FILTER (store IS NULL OR dept IS NULL OR week_date IS NULL) AS n_bad_keys,
    count(DISTINCT report_id) FILTER (weekly_sales IS NULL) AS n_missing,
    count(DISTINCT report_id) FILTER (weekly_sales < 0) AS n_negative,
    count(DISTINCT report_id) FILTER (weekly_sales = 0) AS n_zero,
    count(DISTINCT report_id) FILTER (report_day - week_date > 7) AS n_delayed
FROM (SELECT *, make_timestamp(epoch_us(reported_at))::DATE AS report_day FROM reports)
GROUP BY report_day
