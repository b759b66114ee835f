-- Change of each cost centre's net from the previous calendar month.
WITH per AS (
    SELECT periodenavn, kostnadssted, CAST(SUM(netto_nok) AS DECIMAL(28, 2)) AS net_nok
    FROM (SELECT DISTINCT * FROM fak_kontanthovedbok)
    WHERE er_bilagsposteringer = 1 AND regexp_full_match(periodenavn, '[0-9]{4}-(0[1-9]|1[0-2])')
    GROUP BY ALL
)
SELECT c.periodenavn, c.kostnadssted, c.net_nok, p.net_nok AS prev_nok, c.net_nok - p.net_nok AS change_nok
FROM per c LEFT JOIN per p
  ON p.kostnadssted IS NOT DISTINCT FROM c.kostnadssted
 AND p.periodenavn = strftime(CAST(strptime(c.periodenavn || '-01', '%Y-%m-%d') AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
