-- country_share_weekly
WITH
per_country AS (
    SELECT project AS package_name,
           CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS package_downloaded_week,
           country_code, CAST(count(*) AS BIGINT) AS downloads
    FROM download_events
    GROUP BY ALL
)
SELECT *, CAST(downloads AS DOUBLE) / sum(downloads) OVER (PARTITION BY package_name, package_downloaded_week) AS share
FROM per_country
