-- Failure counts of the standard data tests on postings.
WITH c AS (
    SELECT 'not_null:posting_id' AS "check", COUNT(*) FILTER (WHERE posting_id IS NULL) AS failures FROM fak_kontanthovedbok
    UNION ALL SELECT 'not_null:periodenavn', COUNT(*) FILTER (WHERE periodenavn IS NULL) FROM fak_kontanthovedbok
    UNION ALL SELECT 'not_null:regnskapsdato', COUNT(*) FILTER (WHERE regnskapsdato IS NULL) FROM fak_kontanthovedbok
    UNION ALL SELECT 'not_null:fk_dim_statsregnskapskonti', COUNT(*) FILTER (WHERE fk_dim_statsregnskapskonti IS NULL) FROM fak_kontanthovedbok
    UNION ALL SELECT 'not_null:netto_nok', COUNT(*) FILTER (WHERE netto_nok IS NULL) FROM fak_kontanthovedbok
    UNION ALL SELECT 'unique:posting_id', COALESCE(SUM(n), 0) FROM (
        SELECT COUNT(*) AS n FROM fak_kontanthovedbok WHERE posting_id IS NOT NULL GROUP BY posting_id HAVING COUNT(*) > 1)
    UNION ALL SELECT 'accepted_values:er_bilagsposteringer',
        COUNT(*) FILTER (WHERE er_bilagsposteringer IS NOT NULL AND er_bilagsposteringer NOT IN (0, 1)) FROM fak_kontanthovedbok
    UNION ALL SELECT 'relationships:fk_dim_statsregnskapskonti', COUNT(*) FROM fak_kontanthovedbok p
        WHERE fk_dim_statsregnskapskonti IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM dim_statsregnskapskonti d WHERE d.pk_dim_statsregnskapskonti = p.fk_dim_statsregnskapskonti)
    UNION ALL SELECT 'row_count', CASE WHEN COUNT(*) = 0 THEN 1 ELSE 0 END FROM fak_kontanthovedbok
)
SELECT "check", failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM c
