-- Budget, latest forecast and actual amounts per year, segment and code.
WITH typed AS (
    SELECT linje_id, versjon, periodenavn, statsregnskapskonto, artskonto, kostnadssted, oppgave, loaded_at,
           CAST(replace(regexp_replace(belop, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(18, 2)) AS belop_nok
    FROM (SELECT * FROM plan_linjer WHERE regexp_full_match(regexp_replace(belop, '^\s+|\s+$', '', 'g'), '-?[0-9]{1,16}([.,][0-9]{1,2})?'))
),
coded AS (
    SELECT t.*, s.produkt, s.felles,
           row_number() OVER (
               PARTITION BY versjon, periodenavn, statsregnskapskonto, artskonto, kostnadssted, s.produkt, oppgave, s.felles
               ORDER BY loaded_at DESC, t.linje_id DESC) AS place
    FROM typed t LEFT JOIN plan_segmenter s ON s.linje_id = t.linje_id
),
forecasts AS (
    SELECT substr(versjon, 10, 4) AS ar, max(versjon) AS versjon
    FROM typed WHERE regexp_full_match(versjon, 'prognose_[0-9]{4}_t[0-9]') GROUP BY 1
),
years AS (
    SELECT ar FROM forecasts
    UNION
    SELECT substr(versjon, 10, 4) FROM typed WHERE regexp_full_match(versjon, 'budsjett_[0-9]{4}')
),
sides AS (
    SELECT substr(versjon, 10, 4) AS ar, statsregnskapskonto, artskonto, kostnadssted, produkt, oppgave, felles,
           belop_nok AS budget, NULL AS forecast, NULL AS actual
    FROM coded WHERE place = 1 AND regexp_full_match(versjon, 'budsjett_[0-9]{4}')
    UNION ALL
    SELECT substr(versjon, 10, 4), statsregnskapskonto, artskonto, kostnadssted, produkt, oppgave, felles, NULL, belop_nok, NULL
    FROM coded WHERE place = 1 AND versjon IN (SELECT versjon FROM forecasts)
    UNION ALL
    SELECT substr(periodenavn, 1, 4), d.kode, p.artskonto, p.kostnadssted, p.produkt, p.oppgave, p.felles, NULL, NULL, netto_nok
    FROM (SELECT DISTINCT * FROM fak_kontanthovedbok WHERE er_bilagsposteringer = 1) p
    LEFT JOIN dim_statsregnskapskonti d ON d.pk_dim_statsregnskapskonti = p.fk_dim_statsregnskapskonti
    WHERE substr(periodenavn, 5, 1) = '-' AND substr(periodenavn, 1, 4) IN (SELECT ar FROM years)
),
long AS (
    SELECT ar, unnest(['statsregnskapskonto', 'artskonto', 'kostnadssted', 'produkt', 'oppgave', 'felles']) AS segment,
           unnest([statsregnskapskonto, artskonto, kostnadssted, produkt, oppgave, felles]) AS code, budget, forecast, actual
    FROM sides
)
SELECT CAST(ar AS INT) AS ar, segment, code, CAST(coalesce(sum(budget), 0) AS DECIMAL(28, 2)) AS budget_nok,
       CAST(coalesce(sum(forecast), 0) AS DECIMAL(28, 2)) AS forecast_nok, CAST(coalesce(sum(actual), 0) AS DECIMAL(28, 2)) AS actual_nok
FROM long GROUP BY ar, segment, code
