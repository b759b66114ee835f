-- Voucher postings and their net per period (the default extraction query).
SELECT periodenavn, COUNT(*) AS postings, SUM(netto_nok) AS netto_nok
FROM fak_kontanthovedbok WHERE er_bilagsposteringer = 1 GROUP BY periodenavn
