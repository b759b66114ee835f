-- Every posting row landed under the run id.
SELECT *, 'manual__2026-01-01' AS load_run_id FROM fak_kontanthovedbok
