-- Keys restated by later deliveries per plan version, and how far the total moved.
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
, per_key AS (
    SELECT versjon, periodenavn, statsregnskapskonto, artskonto, kostnadssted, oppgave,
           COUNT(DISTINCT loaded_at) AS loads, arg_min(belop_nok, (loaded_at, linje_id)) AS first_nok,
           arg_max(belop_nok, (loaded_at, linje_id)) AS final_nok
    FROM valid GROUP BY ALL
)
SELECT versjon, COUNT(*) AS restated_keys, CAST(SUM(first_nok) AS DECIMAL(28, 2)) AS first_nok,
       CAST(SUM(final_nok) AS DECIMAL(28, 2)) AS final_nok,
       CAST(SUM(final_nok) AS DECIMAL(28, 2)) - CAST(SUM(first_nok) AS DECIMAL(28, 2)) AS change_nok
FROM per_key WHERE loads >= 2 GROUP BY versjon
