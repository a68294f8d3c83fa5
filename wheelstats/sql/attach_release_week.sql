-- attach_release_week
WITH
counts AS (
    SELECT project AS package_name,
           CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS package_downloaded_week,
           CAST(count(*) AS BIGINT) AS downloads
    FROM download_events
    GROUP BY ALL
),
staged AS (
    SELECT lower(name) AS package_name, version AS package_version, summary AS package_summary,
           home_page AS package_home_page, download_url AS package_download_url,
           upload_time AS package_uploaded_at, filename AS package_filename
    FROM distributions
),
kept AS (
    SELECT * FROM staged
    QUALIFY row_number() OVER (
        PARTITION BY package_name, package_version
        ORDER BY package_uploaded_at DESC NULLS LAST, package_filename DESC NULLS LAST) = 1
),
latest AS (
    SELECT package_name, package_version AS latest_package_version, package_summary,
           package_home_page, package_download_url,
           timezone('UTC', date_trunc('second', package_uploaded_at)) AS package_uploaded_at
    FROM kept
    WHERE package_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY package_name
        ORDER BY package_uploaded_at DESC NULLS LAST, package_version DESC NULLS LAST) = 1
),
firsts AS (
    SELECT package_name,
           timezone('UTC', date_trunc('second', CASE WHEN bool_or(package_uploaded_at IS NULL) THEN NULL
                                     ELSE min(package_uploaded_at) END)) AS first_package_uploaded_at
    FROM kept
    WHERE package_name IS NOT NULL
    GROUP BY package_name
),
catalog AS (
    SELECT l.*, f.first_package_uploaded_at FROM latest l JOIN firsts f USING (package_name)
)
SELECT c.package_name, c.package_downloaded_week, c.downloads,
       CAST(date_trunc('week', k.first_package_uploaded_at) AS DATE) AS release_week
FROM counts c JOIN catalog k USING (package_name)
