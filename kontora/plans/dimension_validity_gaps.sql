-- Years missing between a code's first and last yearly row, per dimension.
WITH present AS (
    SELECT DISTINCT 'dim_statsregnskapskonti' AS dimension, kode AS code, ar FROM dim_statsregnskapskonti WHERE kode IS NOT NULL
    UNION SELECT 'dim_artskonti', kode, ar FROM dim_artskonti WHERE kode IS NOT NULL
    UNION SELECT 'dim_kostnadssteder', kostnadssted, ar FROM dim_kostnadssteder WHERE kostnadssted IS NOT NULL
    UNION SELECT 'dim_produkter', kode, ar FROM dim_produkter WHERE kode IS NOT NULL
    UNION SELECT 'dim_oppgaver', kode, ar FROM dim_oppgaver WHERE kode IS NOT NULL
    UNION SELECT 'dim_felles', felles, ar FROM dim_felles WHERE felles IS NOT NULL
),
spans AS (SELECT dimension, code, MIN(ar) AS lo, MAX(ar) AS hi FROM present GROUP BY ALL),
candidates AS (SELECT dimension, code, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS ar FROM spans)
SELECT c.dimension, c.code, c.ar AS missing_year FROM candidates c
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.dimension = c.dimension AND p.code = c.code AND p.ar = c.ar)
