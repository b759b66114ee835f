-- Postings whose cost centre is not in the dimension for the posting's year.
SELECT posting_id, kostnadssted, CAST(year(regnskapsdato) AS INTEGER) AS ar, netto_nok
FROM (SELECT DISTINCT * FROM fak_kontanthovedbok) p
WHERE NOT EXISTS (SELECT 1 FROM dim_kostnadssteder d
                  WHERE d.kostnadssted = p.kostnadssted AND d.ar = year(p.regnskapsdato))
