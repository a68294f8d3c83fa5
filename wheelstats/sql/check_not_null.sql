-- check_not_null
WITH
counts AS (
    SELECT project AS package_name,
           CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS package_downloaded_week,
           CAST(count(*) AS BIGINT) AS downloads
    FROM download_events
    GROUP BY ALL
)
SELECT * FROM counts WHERE package_name IS NULL
