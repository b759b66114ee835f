-- Debits, credits and net per period and natural account.
SELECT periodenavn, artskonto, COUNT(*) AS postings,
       COALESCE(CAST(SUM(netto_nok) FILTER (WHERE netto_nok > 0) AS DECIMAL(28, 2)), 0) AS debit_nok,
       COALESCE(CAST(SUM(netto_nok) FILTER (WHERE netto_nok < 0) AS DECIMAL(28, 2)), 0) AS credit_nok,
       COALESCE(CAST(SUM(netto_nok) FILTER (WHERE netto_nok > 0) AS DECIMAL(28, 2)), 0)
         + COALESCE(CAST(SUM(netto_nok) FILTER (WHERE netto_nok < 0) AS DECIMAL(28, 2)), 0) AS net_nok
FROM (SELECT DISTINCT * FROM fak_kontanthovedbok) WHERE er_bilagsposteringer = 1
GROUP BY periodenavn, artskonto
