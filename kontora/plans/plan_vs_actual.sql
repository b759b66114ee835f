-- Budget 2024 against actual postings per period, cost centre and natural account.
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
, b AS (SELECT periodenavn, kostnadssted, artskonto, CAST(SUM(belop_nok) AS DECIMAL(28, 2)) AS budget_nok
        FROM current_plan WHERE versjon = 'budsjett_2024' GROUP BY ALL),
a AS (SELECT periodenavn, kostnadssted, artskonto, CAST(SUM(netto_nok) AS DECIMAL(28, 2)) AS actual_nok
      FROM (SELECT DISTINCT * FROM fak_kontanthovedbok)
      WHERE er_bilagsposteringer = 1 AND periodenavn LIKE '2024-%' GROUP BY ALL)
SELECT COALESCE(b.periodenavn, a.periodenavn) AS periodenavn,
       CASE WHEN b.periodenavn IS NOT NULL THEN b.kostnadssted ELSE a.kostnadssted END AS kostnadssted,
       CASE WHEN b.periodenavn IS NOT NULL THEN b.artskonto ELSE a.artskonto END AS artskonto,
       budget_nok, actual_nok, COALESCE(actual_nok, 0) - COALESCE(budget_nok, 0) AS deviation_nok
FROM b FULL OUTER JOIN a
  ON b.periodenavn = a.periodenavn AND b.kostnadssted IS NOT DISTINCT FROM a.kostnadssted
 AND b.artskonto IS NOT DISTINCT FROM a.artskonto
