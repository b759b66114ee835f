-- Cost centre and account pairs with postings in a budget year but no current line of that budget.
WITH valid AS (
    SELECT * EXCLUDE (belop),
           CAST(replace(regexp_replace(belop, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(18, 2)) AS belop_nok
    FROM plan_linjer
    WHERE regexp_full_match(regexp_replace(belop, '^\s+|\s+$', '', 'g'), '-?[0-9]{1,16}([.,][0-9]{1,2})?')
),
current_plan AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY versjon, periodenavn, statsregnskapskonto, artskonto, kostnadssted, oppgave
                               ORDER BY loaded_at DESC, linje_id DESC) = 1
),
budgeted AS (SELECT DISTINCT versjon, split_part(versjon, '_', -1) AS yr, kostnadssted, artskonto
             FROM current_plan WHERE versjon LIKE 'budsjett\_%' ESCAPE '\'),
actual AS (SELECT substr(periodenavn, 1, 4) AS yr, kostnadssted, artskonto, COUNT(*) AS postings,
                  CAST(SUM(netto_nok) AS DECIMAL(28, 2)) AS actual_nok
           FROM (SELECT DISTINCT * FROM fak_kontanthovedbok) WHERE er_bilagsposteringer = 1 GROUP BY ALL)
SELECT v.versjon, a.kostnadssted, a.artskonto, a.postings, a.actual_nok
FROM actual a JOIN (SELECT DISTINCT versjon, yr FROM budgeted) v ON v.yr = a.yr
WHERE NOT EXISTS (SELECT 1 FROM budgeted b WHERE b.versjon = v.versjon
                  AND b.kostnadssted IS NOT DISTINCT FROM a.kostnadssted AND b.artskonto IS NOT DISTINCT FROM a.artskonto)
