-- Rows, repeats and spans of every load run.
WITH d AS (SELECT _run_id, COUNT(*) AS n_distinct, CAST(SUM(netto_nok) AS DECIMAL(28, 2)) AS total_nok
           FROM (SELECT DISTINCT * FROM fak_kontanthovedbok) GROUP BY _run_id),
a AS (SELECT _run_id, COUNT(*) AS rows, COUNT(DISTINCT posting_id) AS distinct_postings,
             MIN(regnskapsdato) AS first_date, MAX(regnskapsdato) AS last_date,
             MIN(loaded_at) AS loaded_from, MAX(loaded_at) AS loaded_to
      FROM fak_kontanthovedbok GROUP BY _run_id)
SELECT a._run_id, rows, distinct_postings, rows - n_distinct AS repeated_rows, first_date, last_date,
       loaded_from, loaded_to, total_nok
FROM a JOIN d USING (_run_id)
