-- Posted totals for every cost-centre hierarchy level code in every year.
WITH p AS (SELECT *, CAST(year(regnskapsdato) AS INTEGER) AS ar FROM (SELECT DISTINCT * FROM fak_kontanthovedbok)
           WHERE er_bilagsposteringer = 1),
d AS (SELECT * FROM dim_kostnadssteder
      QUALIFY row_number() OVER (PARTITION BY kostnadssted, ar ORDER BY pk_dim_kostnadssteder DESC) = 1),
j AS (SELECT p.ar, p.netto_nok, d.* EXCLUDE (ar) FROM p JOIN d ON d.kostnadssted = p.kostnadssted AND d.ar = p.ar),
l AS (
    SELECT ar, 'kostnadssted' AS level, kostnadssted AS code, netto_nok FROM j
    UNION ALL SELECT ar, 'niva_5', kostnadsstedsniva_5, netto_nok FROM j
    UNION ALL SELECT ar, 'niva_4', kostnadsstedsniva_4, netto_nok FROM j
    UNION ALL SELECT ar, 'niva_3', kostnadsstedsniva_3, netto_nok FROM j
    UNION ALL SELECT ar, 'niva_2', kostnadsstedsniva_2, netto_nok FROM j
    UNION ALL SELECT ar, 'niva_1', kostnadsstedsniva_1, netto_nok FROM j
    UNION ALL SELECT ar, 'totalniva', kostnadssted_totalniva, netto_nok FROM j
)
SELECT ar, level, code, COUNT(*) AS postings, CAST(SUM(netto_nok) AS DECIMAL(28, 2)) AS total_nok FROM l GROUP BY ALL
