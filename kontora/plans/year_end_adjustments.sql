-- Totals of the year-end adjustment period per year and natural account.
SELECT substr(periodenavn, 1, 4) AS ar, artskonto, COUNT(*) AS postings, CAST(SUM(netto_nok) AS DECIMAL(28, 2)) AS total_nok
FROM (SELECT DISTINCT * FROM fak_kontanthovedbok)
WHERE er_bilagsposteringer = 1 AND periodenavn LIKE '%-13' GROUP BY ALL
