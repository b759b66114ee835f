-- Undeclared objects not read since 2025-01-01.
SELECT object_id, object_name, object_type, last_read_at, bytes FROM db_objekter
WHERE declared_model IS NULL AND (last_read_at IS NULL OR last_read_at < TIMESTAMP '2025-01-01 00:00:00')
