-- Segment codes of distinct postings that are not members of their dimension in the posting's year.
WITH p AS (SELECT DISTINCT * FROM fak_kontanthovedbok),
codes AS (
    SELECT 'artskonto' AS segment, CAST(year(regnskapsdato) AS INTEGER) AS ar, artskonto AS code, netto_nok FROM p
    UNION ALL SELECT 'kostnadssted', CAST(year(regnskapsdato) AS INTEGER), kostnadssted, netto_nok FROM p
    UNION ALL SELECT 'produkt', CAST(year(regnskapsdato) AS INTEGER), produkt, netto_nok FROM p
    UNION ALL SELECT 'oppgave', CAST(year(regnskapsdato) AS INTEGER), oppgave, netto_nok FROM p
    UNION ALL SELECT 'felles', CAST(year(regnskapsdato) AS INTEGER), felles, netto_nok FROM p
),
members AS (
    SELECT 'artskonto' AS segment, ar, kode AS code FROM dim_artskonti
    UNION ALL SELECT 'kostnadssted', ar, kostnadssted FROM dim_kostnadssteder
    UNION ALL SELECT 'produkt', ar, kode FROM dim_produkter
    UNION ALL SELECT 'oppgave', ar, kode FROM dim_oppgaver
    UNION ALL SELECT 'felles', ar, felles FROM dim_felles
)
SELECT segment, ar, code, COUNT(*) AS postings, CAST(SUM(netto_nok) AS DECIMAL(28, 2)) AS total_nok
FROM codes c
WHERE NOT EXISTS (SELECT 1 FROM members m WHERE m.segment = c.segment AND m.ar = c.ar AND m.code = c.code)
GROUP BY ALL
