-- Postings more than four population standard deviations from their account's mean.
WITH p AS (SELECT * FROM (SELECT DISTINCT * FROM fak_kontanthovedbok) WHERE er_bilagsposteringer = 1 AND netto_nok IS NOT NULL),
s AS (SELECT artskonto, COUNT(*) AS n, AVG(CAST(netto_nok AS DOUBLE)) AS mean, STDDEV_POP(CAST(netto_nok AS DOUBLE)) AS sd
      FROM p GROUP BY artskonto)
SELECT p.posting_id, p.artskonto, p.netto_nok, (CAST(p.netto_nok AS DOUBLE) - s.mean) / s.sd AS z
FROM p JOIN s ON p.artskonto IS NOT DISTINCT FROM s.artskonto
WHERE s.n >= 30 AND s.sd > 0 AND abs((CAST(p.netto_nok AS DOUBLE) - s.mean) / s.sd) > 4
