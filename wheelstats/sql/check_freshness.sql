-- check_freshness
SELECT timezone('UTC', max_loaded_at) AS max_loaded_at,
       max_loaded_at IS NULL OR max_loaded_at < TIMESTAMPTZ '2024-12-29 09:00:00+00' AS stale
FROM (SELECT max(upload_time) AS max_loaded_at FROM distributions WHERE upload_time >= TIMESTAMPTZ '2024-12-28 00:00:00+00') f
