-- Posted totals per state-budget chapter and year.
SELECT CAST(year(p.regnskapsdato) AS INTEGER) AS ar, d.kapittel, COUNT(*) AS postings,
       CAST(SUM(p.netto_nok) AS DECIMAL(28, 2)) AS total_nok
FROM (SELECT DISTINCT * FROM fak_kontanthovedbok) p
JOIN dim_statsregnskapskonti d ON p.fk_dim_statsregnskapskonti = d.pk_dim_statsregnskapskonti
WHERE p.er_bilagsposteringer = 1 GROUP BY ALL
