-- sync_packages
WITH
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
mark AS (SELECT COALESCE(timezone('UTC', max(package_uploaded_at)), TIMESTAMP '1900-01-01 00:00:00') AS m FROM served_packages),
changes AS (
    SELECT package_name, latest_package_version, package_summary, package_home_page, package_download_url,
           package_uploaded_at, TIMESTAMP '2025-01-02 06:00:00' AS synced_at
    FROM catalog, mark WHERE package_uploaded_at > m
),
decision AS (
    SELECT (SELECT count(*) FROM changes
            WHERE package_name IS NULL OR latest_package_version IS NULL OR package_uploaded_at IS NULL) = 0
       AND (SELECT count(*) FROM (SELECT package_name FROM changes GROUP BY 1 HAVING count(*) > 1)) = 0
           AS accepted
)
SELECT s.package_name, s.latest_package_version, s.package_summary, s.package_home_page, s.package_download_url, timezone('UTC', s.package_uploaded_at) AS package_uploaded_at, timezone('UTC', s.synced_at) AS synced_at FROM served_packages s, decision
WHERE NOT decision.accepted OR s.package_name NOT IN (SELECT package_name FROM changes)
UNION ALL
SELECT c.* FROM changes c, decision WHERE decision.accepted
