-- Objects whose removal date has passed as of 2026-01-01.
SELECT object_id, object_name, remove_after, CAST(DATE '2026-01-01' - remove_after AS INTEGER) AS days_overdue
FROM db_objekter WHERE remove_after IS NOT NULL AND remove_after <= DATE '2026-01-01'
