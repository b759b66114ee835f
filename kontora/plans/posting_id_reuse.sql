-- Posting ids that carry more than one distinct row.
SELECT posting_id, COUNT(*) AS variants, list_sort(list_distinct(list(_run_id))) AS runs,
       COUNT(DISTINCT netto_nok) AS distinct_amounts
FROM (SELECT DISTINCT * FROM fak_kontanthovedbok)
GROUP BY posting_id HAVING COUNT(*) > 1
