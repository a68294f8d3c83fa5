-- evolve_schema
SELECT project AS package_name, CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS package_downloaded_week,
       CAST(count(*) AS BIGINT) AS downloads,
       CASE WHEN CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) >= DATE '2024-01-01' THEN CAST(count(DISTINCT country_code) AS BIGINT) END
           AS distinct_countries
FROM download_events
GROUP BY 1, 2
