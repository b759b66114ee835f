-- Storage of undeclared objects per database, schema and type.
SELECT split_part(object_name, '.', 1) AS database_name,
       CASE WHEN len(string_split(object_name, '.')) >= 2 THEN string_split(object_name, '.')[2] END AS schema_name,
       upper(trim(object_type)) AS object_type, COUNT(*) AS objects, SUM(bytes) AS total_bytes, SUM(row_count) AS total_rows
FROM db_objekter WHERE declared_model IS NULL GROUP BY ALL
