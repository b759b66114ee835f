-- Plan lines whose amount can be read, with the typed amount.
SELECT linje_id, versjon, periodenavn, statsregnskapskonto, artskonto, kostnadssted, oppgave,
       CAST(replace(regexp_replace(belop, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(18, 2)) AS belop_nok,
       kommentar, loaded_at, _run_id
FROM plan_linjer
WHERE regexp_full_match(regexp_replace(belop, '^\s+|\s+$', '', 'g'), '-?[0-9]{1,16}([.,][0-9]{1,2})?')
