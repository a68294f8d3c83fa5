-- cumulative_downloads
WITH
counts AS (
    SELECT project AS package_name,
           CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS package_downloaded_week,
           CAST(count(*) AS BIGINT) AS downloads
    FROM download_events
    GROUP BY ALL
)
SELECT package_name, package_downloaded_week, downloads,
       CAST(sum(downloads) OVER (PARTITION BY package_name ORDER BY package_downloaded_week) AS BIGINT)
           AS cumulative_downloads
FROM counts
