-- Forecast totals per version and period against actual posted totals.
WITH valid AS (
    SELECT * EXCLUDE (belop),
           CAST(replace(regexp_replace(belop, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(18, 2)) AS belop_nok
    FROM plan_linjer
    WHERE regexp_full_match(regexp_replace(belop, '^\s+|\s+$', '', 'g'), '-?[0-9]{1,16}([.,][0-9]{1,2})?')
),
current_plan AS (
    SELECT versjon, periodenavn, statsregnskapskonto, artskonto, kostnadssted, oppgave, belop_nok, linje_id, loaded_at
    FROM valid
    QUALIFY row_number() OVER (PARTITION BY versjon, periodenavn, statsregnskapskonto, artskonto, kostnadssted, oppgave
                               ORDER BY loaded_at DESC, linje_id DESC) = 1
)
, f AS (SELECT versjon, periodenavn, CAST(SUM(belop_nok) AS DECIMAL(28, 2)) AS forecast_nok
        FROM current_plan WHERE versjon LIKE 'prognose\_%' ESCAPE '\' GROUP BY ALL),
a AS (SELECT periodenavn, CAST(SUM(netto_nok) AS DECIMAL(28, 2)) AS actual_nok
      FROM (SELECT DISTINCT * FROM fak_kontanthovedbok) WHERE er_bilagsposteringer = 1 GROUP BY ALL)
SELECT f.versjon, f.periodenavn, f.forecast_nok, COALESCE(a.actual_nok, 0) AS actual_nok,
       abs(f.forecast_nok - COALESCE(a.actual_nok, 0)) AS abs_error_nok
FROM f LEFT JOIN a ON a.periodenavn = f.periodenavn
