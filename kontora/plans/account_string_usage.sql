-- Usage rows and voucher postings per state-account code of the usage set.
WITH codes AS (SELECT statsregnskapskonto, COUNT(*) AS usage_rows FROM mulige_kontostrenger
               WHERE statsregnskapskonto IS NOT NULL GROUP BY 1),
hits AS (
    SELECT d.kode, COUNT(*) AS n, CAST(SUM(p.netto_nok) AS DECIMAL(28, 2)) AS s
    FROM (SELECT DISTINCT * FROM fak_kontanthovedbok) p
    JOIN dim_statsregnskapskonti d ON p.fk_dim_statsregnskapskonti = d.pk_dim_statsregnskapskonti
    WHERE p.er_bilagsposteringer = 1 GROUP BY d.kode
)
SELECT c.statsregnskapskonto, c.usage_rows, COALESCE(h.n, 0) AS postings, h.s AS posted_nok
FROM codes c LEFT JOIN hits h ON h.kode = c.statsregnskapskonto
