-- Results and failing results per table and ISO week.
SELECT table_name, CAST(date_trunc('week', run_at) AS DATE) AS week_start, COUNT(*) AS results,
       COUNT(*) FILTER (WHERE lower(trim(status)) IN ('fail', 'error')) AS failing,
       COUNT(*) FILTER (WHERE lower(trim(status)) IN ('fail', 'error')) / COUNT(*) AS failure_rate
FROM test_resultater GROUP BY ALL
