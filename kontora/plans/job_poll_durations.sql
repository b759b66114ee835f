-- Distinct polls and polling span per job.
SELECT job_id, COUNT(DISTINCT response_id) AS polls, MIN(polled_at) AS first_polled_at, MAX(polled_at) AS last_polled_at,
       (epoch_us(MAX(polled_at)) - epoch_us(MIN(polled_at))) // 1000000 AS wait_seconds
FROM job_responses GROUP BY job_id
