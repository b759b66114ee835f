-- Type-2 history of state accounts, replaying the years present in the table.
WITH years AS (SELECT ar, dense_rank() OVER (ORDER BY ar) AS idx FROM (SELECT DISTINCT ar FROM dim_statsregnskapskonti)),
snap AS (
    SELECT d.kode, d.ar, y.idx, d.beskrivelse, d.statsregnskapskonto, d.post, d.kapittel
    FROM dim_statsregnskapskonti d JOIN years y USING (ar)
    WHERE d.kode IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY d.kode, d.ar ORDER BY d.pk_dim_statsregnskapskonti DESC) = 1
),
marked AS (
    SELECT *, CASE WHEN lag(idx) OVER w IS NULL OR lag(idx) OVER w <> idx - 1
                     OR lag(beskrivelse) OVER w IS DISTINCT FROM beskrivelse
                     OR lag(statsregnskapskonto) OVER w IS DISTINCT FROM statsregnskapskonto
                     OR lag(post) OVER w IS DISTINCT FROM post
                     OR lag(kapittel) OVER w IS DISTINCT FROM kapittel THEN 1 ELSE 0 END AS opens
    FROM snap WINDOW w AS (PARTITION BY kode ORDER BY idx)
),
versioned AS (SELECT *, SUM(opens) OVER (PARTITION BY kode ORDER BY idx ROWS UNBOUNDED PRECEDING) AS version FROM marked),
v AS (SELECT kode, version, MIN(idx) AS first_idx, MAX(idx) AS last_idx, arg_min(beskrivelse, idx) AS beskrivelse,
             arg_min(statsregnskapskonto, idx) AS statsregnskapskonto, arg_min(post, idx) AS post,
             arg_min(kapittel, idx) AS kapittel
      FROM versioned GROUP BY kode, version)
SELECT v.kode, make_date(CAST(f.ar AS INTEGER), 1, 1) AS valid_from,
       CASE WHEN t.ar IS NOT NULL THEN make_date(CAST(t.ar AS INTEGER), 1, 1) END AS valid_to,
       v.beskrivelse, v.statsregnskapskonto, v.post, v.kapittel, t.ar IS NULL AS is_current
FROM v JOIN years f ON f.idx = v.first_idx LEFT JOIN years t ON t.idx = v.last_idx + 1
