-- Ledger export groups added, removed or changed by postings loaded from 2025-07-01.
WITH joined AS (
    SELECT p.*, d.post
    FROM (SELECT DISTINCT * FROM fak_kontanthovedbok) p
    JOIN dim_statsregnskapskonti d ON p.fk_dim_statsregnskapskonti = d.pk_dim_statsregnskapskonti
    WHERE p.er_bilagsposteringer = 1 AND p.regnskapsdato >= DATE '2023-01-01'
),
keyed AS (
    SELECT periodenavn AS periode_navn, post || '000000' AS statsregnskapskonti_segment_kode,
           artskonto AS artskonti_segment_kode, kostnadssted AS kostnadssteder_segment_kode,
           produkt AS produkter_segment_kode, oppgave AS oppgaver_segment_kode, felles AS felles_segment_kode,
           netto_nok, loaded_at
    FROM joined
),
old AS (SELECT * EXCLUDE (netto_nok, loaded_at), CAST(SUM(netto_nok) AS DECIMAL(28, 2)) AS old_sum
        FROM keyed WHERE loaded_at < TIMESTAMP '2025-07-01 00:00:00' GROUP BY ALL),
new AS (SELECT * EXCLUDE (netto_nok, loaded_at), CAST(SUM(netto_nok) AS DECIMAL(28, 2)) AS new_sum
        FROM keyed GROUP BY ALL),
j AS (
    SELECT COALESCE(n.periode_navn, o.periode_navn) AS periode_navn,
           COALESCE(n.statsregnskapskonti_segment_kode, o.statsregnskapskonti_segment_kode) AS statsregnskapskonti_segment_kode,
           COALESCE(n.artskonti_segment_kode, o.artskonti_segment_kode) AS artskonti_segment_kode,
           COALESCE(n.kostnadssteder_segment_kode, o.kostnadssteder_segment_kode) AS kostnadssteder_segment_kode,
           COALESCE(n.produkter_segment_kode, o.produkter_segment_kode) AS produkter_segment_kode,
           COALESCE(n.oppgaver_segment_kode, o.oppgaver_segment_kode) AS oppgaver_segment_kode,
           COALESCE(n.felles_segment_kode, o.felles_segment_kode) AS felles_segment_kode,
           o.periode_navn IS NOT NULL AS in_old, n.periode_navn IS NOT NULL AS in_new, old_sum, new_sum
    FROM new n FULL OUTER JOIN old o
      ON n.periode_navn IS NOT DISTINCT FROM o.periode_navn
     AND n.statsregnskapskonti_segment_kode IS NOT DISTINCT FROM o.statsregnskapskonti_segment_kode
     AND n.artskonti_segment_kode IS NOT DISTINCT FROM o.artskonti_segment_kode
     AND n.kostnadssteder_segment_kode IS NOT DISTINCT FROM o.kostnadssteder_segment_kode
     AND n.produkter_segment_kode IS NOT DISTINCT FROM o.produkter_segment_kode
     AND n.oppgaver_segment_kode IS NOT DISTINCT FROM o.oppgaver_segment_kode
     AND n.felles_segment_kode IS NOT DISTINCT FROM o.felles_segment_kode
)
SELECT periode_navn, statsregnskapskonti_segment_kode, artskonti_segment_kode, kostnadssteder_segment_kode,
       produkter_segment_kode, oppgaver_segment_kode, felles_segment_kode,
       CASE WHEN in_new AND NOT in_old THEN 'added' WHEN in_old AND NOT in_new THEN 'removed' ELSE 'changed' END AS change,
       old_sum, new_sum
FROM j
WHERE NOT (in_old AND in_new) OR old_sum IS DISTINCT FROM new_sum
