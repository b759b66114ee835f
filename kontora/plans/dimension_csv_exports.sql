-- Data rows of each of the six dimension exports.
SELECT 'dim_accounts_export' AS export_name, COUNT(*) AS rows FROM dim_artskonti
UNION ALL SELECT 'dim_cost_centres_export', COUNT(*) FROM dim_kostnadssteder
UNION ALL SELECT 'dim_products_export', COUNT(*) FROM dim_produkter
UNION ALL SELECT 'dim_tasks_export', COUNT(*) FROM dim_oppgaver
UNION ALL SELECT 'dim_shared_export', COUNT(*) FROM dim_felles
UNION ALL SELECT 'dim_state_accounts_export', COUNT(*) FROM dim_statsregnskapskonti d
    WHERE d.kode IS NULL OR EXISTS (SELECT 1 FROM mulige_kontostrenger m WHERE m.statsregnskapskonto = d.kode)
