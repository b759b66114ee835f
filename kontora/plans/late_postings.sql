-- Postings loaded at or after their period closed (day 5 of the following month; period 13 closes like 12).
WITH p AS (SELECT DISTINCT * FROM fak_kontanthovedbok),
c AS (
    SELECT *, CAST(make_date(CAST(substr(periodenavn, 1, 4) AS INTEGER), LEAST(CAST(substr(periodenavn, 6, 2) AS INTEGER), 12), 1)
              + INTERVAL 1 MONTH + INTERVAL 4 DAY AS TIMESTAMP) AS close_at
    FROM p WHERE regexp_full_match(periodenavn, '[0-9]{4}-(0[1-9]|1[0-3])')
)
SELECT posting_id, periodenavn, regnskapsdato, loaded_at, netto_nok,
       CAST((epoch_us(loaded_at) - epoch_us(close_at)) // 86400000000 AS INTEGER) AS days_late
FROM c WHERE loaded_at >= close_at
