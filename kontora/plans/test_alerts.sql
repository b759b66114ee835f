-- Failing test results with no alert sent.
SELECT result_id, run_at, table_name, check_name, column_name, lower(status) AS status, failures
FROM test_resultater
WHERE lower(trim(status)) IN ('fail', 'error') AND alert_sent_at IS NULL
