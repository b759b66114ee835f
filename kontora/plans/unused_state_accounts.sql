-- State accounts with a code that no account string uses.
SELECT pk_dim_statsregnskapskonti, kode, ar, beskrivelse
FROM dim_statsregnskapskonti d
WHERE d.kode IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM mulige_kontostrenger m WHERE m.statsregnskapskonto = d.kode)
