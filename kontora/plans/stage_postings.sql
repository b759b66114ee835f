-- One row per distinct posting row.
SELECT DISTINCT * FROM fak_kontanthovedbok
