-- Checks whose passing state flips at least twice in run order.
WITH s AS (
    SELECT table_name, check_name, column_name, lower(trim(status)) IN ('fail', 'error') AS failing,
           lag(lower(trim(status)) IN ('fail', 'error')) OVER (
               PARTITION BY table_name, check_name, column_name ORDER BY run_at, result_id) AS prev
    FROM test_resultater
)
SELECT table_name, check_name, column_name, COUNT(*) AS runs,
       COUNT(*) FILTER (WHERE prev IS NOT NULL AND prev <> failing) AS flips
FROM s GROUP BY ALL HAVING COUNT(*) FILTER (WHERE prev IS NOT NULL AND prev <> failing) >= 2
