-- Hash keys of the ledger export carried by two or more rows (NULL included).
WITH joined AS (
    SELECT p.*, d.post
    FROM (SELECT DISTINCT * FROM fak_kontanthovedbok) p
    JOIN dim_statsregnskapskonti d ON p.fk_dim_statsregnskapskonti = d.pk_dim_statsregnskapskonti
    WHERE p.er_bilagsposteringer = 1 AND p.regnskapsdato >= DATE '2023-01-01'
),
export AS (
    SELECT md5(periodenavn || (post || '000000') || artskonto || kostnadssted || produkt || oppgave || felles) AS pk,
           SUM(netto_nok) AS s
    FROM joined
    GROUP BY periodenavn, post || '000000', artskonto, kostnadssted, produkt, oppgave, felles
)
SELECT pk, COUNT(*) AS rows, CAST(SUM(s) AS DECIMAL(28, 2)) AS total
FROM export GROUP BY pk HAVING COUNT(*) >= 2
