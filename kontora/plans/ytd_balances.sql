-- Period net and year-to-date balance per natural account.
WITH per AS (
    SELECT periodenavn, artskonto, CAST(SUM(netto_nok) AS DECIMAL(28, 2)) AS period_nok
    FROM (SELECT DISTINCT * FROM fak_kontanthovedbok) WHERE er_bilagsposteringer = 1 GROUP BY ALL
)
SELECT periodenavn, artskonto, period_nok,
       CAST(SUM(COALESCE(period_nok, 0)) OVER (PARTITION BY artskonto, substr(periodenavn, 1, 4) ORDER BY periodenavn
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 2)) AS ytd_nok
FROM per
