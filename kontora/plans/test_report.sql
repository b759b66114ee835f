-- Test history per table, check and column.
SELECT table_name, check_name, column_name, COUNT(*) AS runs,
       COUNT(*) FILTER (WHERE lower(trim(status)) IN ('fail', 'error')) AS failing_runs,
       SUM(failures) AS total_failures, MAX(run_at) AS latest_run_at,
       lower(arg_max(status, (run_at, result_id))) AS latest_status
FROM test_resultater GROUP BY ALL
