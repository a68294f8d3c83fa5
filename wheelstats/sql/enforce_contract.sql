-- enforce_contract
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
),
windowed AS (
    SELECT package_name, package_downloaded_week, downloads,
           CAST(sum(downloads) OVER (PARTITION BY package_name ORDER BY package_downloaded_week) AS BIGINT)
               AS cumulative_downloads,
           min(package_downloaded_week) OVER (PARTITION BY package_name) AS package_first
    FROM counts
    WHERE package_name IS NOT NULL
),
global_first AS (SELECT min(package_downloaded_week) AS first_week FROM counts),
releases AS (
    SELECT package_name, CAST(date_trunc('week', first_package_uploaded_at) AS DATE) AS release_week FROM catalog
),
origin AS (
    SELECT w.*, CASE WHEN r.release_week IS NULL THEN NULL
                     ELSE least(greatest(r.release_week, g.first_week), w.package_first) END
                     AS first_distribution_week
    FROM windowed w JOIN releases r USING (package_name) CROSS JOIN global_first g
),
metrics AS (
    SELECT package_name, package_downloaded_week, downloads, cumulative_downloads,
           first_distribution_week,
           CAST(date_diff('day', first_distribution_week, package_downloaded_week) // 7 + 1 AS BIGINT)
               AS weeks_since_first_distribution
    FROM origin
)
SELECT null_violations, key_violations, null_violations = 0 AND key_violations = 0 AS accepted
FROM (SELECT CAST(count(*) AS BIGINT) AS null_violations FROM metrics
      WHERE package_downloaded_week BETWEEN DATE '2023-01-02' AND DATE '2024-12-23'
        AND (package_name IS NULL OR downloads IS NULL OR cumulative_downloads IS NULL
             OR first_distribution_week IS NULL OR weeks_since_first_distribution IS NULL)) n,
     (SELECT CAST(count(*) AS BIGINT) AS key_violations FROM (
         SELECT package_name, package_downloaded_week FROM metrics
         WHERE package_downloaded_week BETWEEN DATE '2023-01-02' AND DATE '2024-12-23'
         GROUP BY 1, 2 HAVING count(*) > 1)) k
