-- One current plan line per version, period and account string.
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
SELECT * FROM current_plan
