-- Postings with a NULL or unknown state-account key.
SELECT posting_id, fk_dim_statsregnskapskonti, periodenavn, netto_nok,
       CASE WHEN fk_dim_statsregnskapskonti IS NULL THEN 'null key' ELSE 'unknown key' END AS reason
FROM (SELECT DISTINCT * FROM fak_kontanthovedbok) p
WHERE fk_dim_statsregnskapskonti IS NULL
   OR NOT EXISTS (SELECT 1 FROM dim_statsregnskapskonti d WHERE d.pk_dim_statsregnskapskonti = p.fk_dim_statsregnskapskonti)
