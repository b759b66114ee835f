-- Number of rows of the ledger period export.
WITH joined AS (
    SELECT p.*, d.post
    FROM (SELECT DISTINCT * FROM fak_kontanthovedbok) p
    JOIN dim_statsregnskapskonti d ON p.fk_dim_statsregnskapskonti = d.pk_dim_statsregnskapskonti
    WHERE p.er_bilagsposteringer = 1 AND p.regnskapsdato >= DATE '2023-01-01'
),
grouped AS (
    SELECT periodenavn AS periode_navn, post || '000000' AS statsregnskapskonti_segment_kode,
           artskonto AS artskonti_segment_kode, kostnadssted AS kostnadssteder_segment_kode,
           produkt AS produkter_segment_kode, oppgave AS oppgaver_segment_kode, felles AS felles_segment_kode,
           CAST(SUM(netto_nok) AS DECIMAL(28, 2)) AS sum_netto_nok
    FROM joined GROUP BY ALL
),
export AS (
    SELECT md5(periode_navn || statsregnskapskonti_segment_kode || artskonti_segment_kode || kostnadssteder_segment_kode
               || produkter_segment_kode || oppgaver_segment_kode || felles_segment_kode) AS pk, *
    FROM grouped
)
SELECT COUNT(*) AS rows FROM export
