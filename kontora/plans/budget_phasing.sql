-- Monthly phasing of each yearly budget against actual postings, with year-to-date shares.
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
plan AS (SELECT * FROM current_plan WHERE versjon LIKE 'budsjett\_%' ESCAPE '\'),
budget AS (SELECT versjon, periodenavn, CAST(SUM(belop_nok) AS DECIMAL(28, 2)) AS budget_nok FROM plan GROUP BY ALL),
versions AS (SELECT DISTINCT versjon, split_part(versjon, '_', -1) AS yr FROM plan),
actual AS (
    SELECT v.versjon, a.periodenavn, a.actual_nok
    FROM (SELECT periodenavn, CAST(SUM(netto_nok) AS DECIMAL(28, 2)) AS actual_nok
          FROM (SELECT DISTINCT * FROM fak_kontanthovedbok) WHERE er_bilagsposteringer = 1 GROUP BY ALL) a
    JOIN versions v ON substr(a.periodenavn, 1, 4) = v.yr
),
months AS (
    SELECT COALESCE(b.versjon, a.versjon) AS versjon, COALESCE(b.periodenavn, a.periodenavn) AS periodenavn,
           b.budget_nok, a.actual_nok
    FROM budget b FULL OUTER JOIN actual a ON a.versjon = b.versjon AND a.periodenavn = b.periodenavn
)
SELECT versjon, periodenavn, budget_nok, actual_nok,
       CASE WHEN SUM(COALESCE(budget_nok, 0)) OVER (PARTITION BY versjon) <> 0
            THEN CAST(SUM(COALESCE(budget_nok, 0)) OVER (PARTITION BY versjon ORDER BY periodenavn ROWS UNBOUNDED PRECEDING) AS DOUBLE)
                 / CAST(SUM(COALESCE(budget_nok, 0)) OVER (PARTITION BY versjon) AS DOUBLE) END AS budget_share_ytd,
       CASE WHEN SUM(COALESCE(actual_nok, 0)) OVER (PARTITION BY versjon) <> 0
            THEN CAST(SUM(COALESCE(actual_nok, 0)) OVER (PARTITION BY versjon ORDER BY periodenavn ROWS UNBOUNDED PRECEDING) AS DOUBLE)
                 / CAST(SUM(COALESCE(actual_nok, 0)) OVER (PARTITION BY versjon) AS DOUBLE) END AS actual_share_ytd
FROM months
