-- source_freshness_check
SELECT 'file_downloads' AS source, timezone('UTC', max_loaded_at) AS max_loaded_at,
       CASE WHEN max_loaded_at IS NULL OR max_loaded_at < TIMESTAMPTZ '2024-12-29 22:00:00+00' THEN 'error' ELSE 'pass' END AS status
FROM (SELECT max("timestamp") AS max_loaded_at FROM download_events WHERE "timestamp" >= TIMESTAMPTZ '2024-12-29 00:00:00+00') a
UNION ALL
SELECT 'distribution_metadata', timezone('UTC', max_loaded_at),
       CASE WHEN max_loaded_at IS NULL OR max_loaded_at < TIMESTAMPTZ '2024-12-29 22:00:00+00' THEN 'error' ELSE 'pass' END
FROM (SELECT max(upload_time) AS max_loaded_at FROM distributions WHERE upload_time >= TIMESTAMPTZ '2024-12-29 00:00:00+00') b
