-- python_version_downloads
SELECT project AS package_name,
       CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS package_downloaded_week,
       NULLIF(regexp_extract(details.python, '^(\d+\.\d+)', 1), '') AS python_version,
       CAST(count(*) AS BIGINT) AS downloads
FROM download_events
GROUP BY 1, 2, 3
