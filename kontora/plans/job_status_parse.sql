-- Typed fields of every distinct polled response.
SELECT response_id, job_id, polled_at,
       COALESCE(json_type(jb) = 'OBJECT', false) AS valid_json,
       json_extract_string(jb, '$.status') AS status,
       json_extract_string(jb, '$.job_result.error_message') AS error_message,
       CAST(json_extract_string(jb, '$.job_result.dbt_run_result.success') AS BOOLEAN) AS success,
       json_extract_string(jb, '$.job_result.dbt_run_result.exception') AS exception,
       from_json(json_extract(jb, '$.job_result.dbt_log'),
            '[{"level":"VARCHAR","code":"VARCHAR","msg":"VARCHAR"}]') AS log
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM (SELECT DISTINCT * FROM job_responses))
