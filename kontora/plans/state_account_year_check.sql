-- Open account strings against voucher postings per state account and year.
WITH opened AS (
    SELECT m.statsregnskapskonto AS kode, y.ar, COUNT(DISTINCT m.kontostreng_id) AS open_strings
    FROM mulige_kontostrenger m JOIN kontostreng_ar y ON y.kontostreng_id = m.kontostreng_id
    WHERE m.statsregnskapskonto IS NOT NULL
    GROUP BY ALL
),
used AS (
    SELECT d.kode, CAST(year(p.regnskapsdato) AS INTEGER) AS ar, COUNT(*) AS postings, COALESCE(SUM(p.netto_nok), 0) AS posted_nok
    FROM (SELECT DISTINCT * FROM fak_kontanthovedbok WHERE er_bilagsposteringer = 1) p
    JOIN dim_statsregnskapskonti d ON d.pk_dim_statsregnskapskonti = p.fk_dim_statsregnskapskonti
    WHERE d.kode IS NOT NULL
    GROUP BY ALL
)
SELECT kode, ar, COALESCE(open_strings, 0) AS open_strings, COALESCE(postings, 0) AS postings,
       CAST(COALESCE(posted_nok, 0) AS DECIMAL(28, 2)) AS posted_nok,
       CASE WHEN open_strings IS NULL THEN 'posted but not open' WHEN postings IS NULL THEN 'open but unused' ELSE 'in use' END AS finding
FROM opened FULL JOIN used USING (kode, ar)
