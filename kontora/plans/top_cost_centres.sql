-- The ten cost centres with the largest net in each year.
WITH per AS (
    SELECT CAST(year(regnskapsdato) AS INTEGER) AS ar, kostnadssted, CAST(SUM(netto_nok) AS DECIMAL(28, 2)) AS net_nok
    FROM (SELECT DISTINCT * FROM fak_kontanthovedbok)
    WHERE er_bilagsposteringer = 1 AND kostnadssted IS NOT NULL GROUP BY ALL
)
SELECT ar, CAST(row_number() OVER (PARTITION BY ar ORDER BY net_nok DESC, kostnadssted) AS INTEGER) AS rank,
       kostnadssted, net_nok
FROM per WHERE net_nok IS NOT NULL
QUALIFY rank <= 10
