WITH postings AS (SELECT DISTINCT * FROM fak_kontanthovedbok),
members AS (
  SELECT 'artskonto' AS segment, kode AS code, posterbar_fra_dato AS since, posterbar_til_dato AS until, pk_dim_artskonti AS pk FROM dim_artskonti
  UNION ALL SELECT 'kostnadssted', kostnadssted, posterbar_fra_dato, posterbar_til_dato, pk_dim_kostnadssteder FROM dim_kostnadssteder
  UNION ALL SELECT 'produkt', kode, posterbar_fra_dato, posterbar_til_dato, pk_dim_produkter FROM dim_produkter
  UNION ALL SELECT 'oppgave', kode, posterbar_fra_dato, posterbar_til_dato, pk_dim_oppgaver FROM dim_oppgaver
  UNION ALL SELECT 'felles', felles, posterbar_fra_dato, posterbar_til_dato, pk_dim_felles FROM dim_felles
),
codes AS (
  SELECT posting_id, regnskapsdato, 'artskonto' AS segment, artskonto AS code FROM postings
  UNION ALL SELECT posting_id, regnskapsdato, 'kostnadssted', kostnadssted FROM postings
  UNION ALL SELECT posting_id, regnskapsdato, 'produkt', produkt FROM postings
  UNION ALL SELECT posting_id, regnskapsdato, 'oppgave', oppgave FROM postings
  UNION ALL SELECT posting_id, regnskapsdato, 'felles', felles FROM postings
),
ranked AS (
  SELECT c.posting_id, c.segment, m.pk,
         row_number() OVER (PARTITION BY c.posting_id, c.segment ORDER BY m.since DESC NULLS LAST, m.pk DESC) AS place
  FROM codes c
  JOIN members m ON m.segment = c.segment AND m.code = c.code
   AND (m.since IS NULL OR m.since <= c.regnskapsdato) AND (m.until IS NULL OR m.until >= c.regnskapsdato)
),
keys AS (
  SELECT posting_id,
         max(pk) FILTER (segment = 'artskonto') AS artskonto, max(pk) FILTER (segment = 'kostnadssted') AS kostnadssted,
         max(pk) FILTER (segment = 'produkt') AS produkt, max(pk) FILTER (segment = 'oppgave') AS oppgave, max(pk) FILTER (segment = 'felles') AS felles
  FROM ranked WHERE place = 1 GROUP BY posting_id
)
SELECT p.posting_id, p.bilag_id, p.periodenavn, p.regnskapsdato, p.er_bilagsposteringer,
       CASE WHEN p.fk_dim_statsregnskapskonti IN (SELECT pk_dim_statsregnskapskonti FROM dim_statsregnskapskonti)
            THEN p.fk_dim_statsregnskapskonti ELSE -1 END AS fk_dim_statsregnskapskonti,
       coalesce(k.artskonto, -1) AS fk_dim_artskonti, coalesce(k.kostnadssted, -1) AS fk_dim_kostnadssteder,
       coalesce(k.produkt, -1) AS fk_dim_produkter, coalesce(k.oppgave, -1) AS fk_dim_oppgaver, coalesce(k.felles, -1) AS fk_dim_felles,
       p.netto_nok
FROM postings p LEFT JOIN keys k USING (posting_id)
