-- Vouchers whose line numbers do not run 1..n, each exactly once.
WITH p AS (SELECT DISTINCT * FROM fak_kontanthovedbok)
SELECT bilag_id, COUNT(DISTINCT bilagslinje) AS lines, MIN(bilagslinje) AS first_line, MAX(bilagslinje) AS last_line,
       COUNT(bilagslinje) - COUNT(DISTINCT bilagslinje) AS repeated_lines
FROM p GROUP BY bilag_id
HAVING MIN(bilagslinje) <> 1 OR MAX(bilagslinje) <> COUNT(DISTINCT bilagslinje)
    OR COUNT(bilagslinje) > COUNT(DISTINCT bilagslinje) OR MIN(bilagslinje) IS NULL
