-- Money in the filtered, joined postings against money in the export.
WITH joined AS (
    SELECT p.*, d.post
    FROM (SELECT DISTINCT * FROM fak_kontanthovedbok) p
    JOIN dim_statsregnskapskonti d ON p.fk_dim_statsregnskapskonti = d.pk_dim_statsregnskapskonti
    WHERE p.er_bilagsposteringer = 1 AND p.regnskapsdato >= DATE '2023-01-01'
),
export AS (
    SELECT SUM(netto_nok) AS s
    FROM joined
    GROUP BY periodenavn, post || '000000', artskonto, kostnadssted, produkt, oppgave, felles
),
src AS (SELECT COUNT(*) AS n, CAST(SUM(netto_nok) AS DECIMAL(28, 2)) AS total FROM joined),
exp AS (SELECT COUNT(*) AS n, CAST(SUM(s) AS DECIMAL(28, 2)) AS total FROM export)
SELECT src.n AS source_rows, exp.n AS export_rows, src.total AS source_total, exp.total AS export_total,
       (src.total = exp.total OR (src.total IS NULL AND exp.total IS NULL)) AS balanced
FROM src, exp
