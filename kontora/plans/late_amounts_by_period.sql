-- Money that arrived after each period closed.
WITH p AS (SELECT DISTINCT * FROM fak_kontanthovedbok),
c AS (
    SELECT *, CAST(make_date(CAST(substr(periodenavn, 1, 4) AS INTEGER), LEAST(CAST(substr(periodenavn, 6, 2) AS INTEGER), 12), 1)
              + INTERVAL 1 MONTH + INTERVAL 4 DAY AS TIMESTAMP) AS close_at
    FROM p WHERE regexp_full_match(periodenavn, '[0-9]{4}-(0[1-9]|1[0-3])')
),
l AS (SELECT *, CAST((epoch_us(loaded_at) - epoch_us(close_at)) // 86400000000 AS INTEGER) AS days_late
      FROM c WHERE loaded_at >= close_at)
SELECT periodenavn, COUNT(*) AS late_postings, CAST(SUM(netto_nok) AS DECIMAL(28, 2)) AS late_nok,
       MAX(days_late) AS max_days_late
FROM l GROUP BY periodenavn
