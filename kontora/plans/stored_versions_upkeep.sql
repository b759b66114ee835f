WITH postings AS (SELECT DISTINCT * FROM fak_kontanthovedbok),
refreshes AS (
  SELECT month, row_number() OVER (ORDER BY month) AS version, count(*) OVER () AS refreshes
  FROM (SELECT DISTINCT strftime(loaded_at, '%Y-%m') AS month FROM postings WHERE loaded_at IS NOT NULL)
)
SELECT CAST(r.version AS INTEGER) AS version, r.month, count(*) AS postings, CAST(sum(p.netto_nok) AS DECIMAL(28, 2)) AS total_nok
FROM refreshes r JOIN postings p ON strftime(p.loaded_at, '%Y-%m') <= r.month
WHERE r.version > r.refreshes - 7 OR r.version = 12
GROUP BY r.version, r.month
