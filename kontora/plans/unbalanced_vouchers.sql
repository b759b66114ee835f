-- Vouchers whose lines do not net to zero.
SELECT bilag_id, COUNT(*) AS lines, CAST(SUM(netto_nok) AS DECIMAL(28, 2)) AS net_nok
FROM (SELECT DISTINCT * FROM fak_kontanthovedbok)
GROUP BY bilag_id HAVING SUM(netto_nok) IS NOT NULL AND SUM(netto_nok) <> 0
