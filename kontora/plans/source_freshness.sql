-- Age and grade of the newest load of each source, as of 2026-01-01.
WITH s AS (
    SELECT 'fak_kontanthovedbok' AS source, COUNT(*) AS rows, MAX(loaded_at) AS newest FROM fak_kontanthovedbok
    UNION ALL SELECT 'plan_linjer', COUNT(*), MAX(loaded_at) FROM plan_linjer
    UNION ALL SELECT 'job_responses', COUNT(*), MAX(polled_at) FROM job_responses
),
a AS (SELECT *, (epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(newest)) / 3.6e9 AS age_hours FROM s)
SELECT source, rows, newest, age_hours,
       CASE WHEN rows = 0 OR newest IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM a
