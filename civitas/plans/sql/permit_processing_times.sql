SELECT year(issue_date)::INTEGER AS issue_year, coalesce(work_class, 'Unknown') AS work_class, count(*) AS permits,
       quantile_cont(days, 0.5)::DOUBLE AS median_days, quantile_cont(days, 0.9)::DOUBLE AS p90_days, max(days)::INTEGER AS max_days
FROM (SELECT *, date_diff('day', intake_date, issue_date) AS days FROM {{permits_ingest}} WHERE issue_date >= intake_date)
GROUP BY ALL
