-- first_release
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
firsts AS (
    SELECT package_name,
           timezone('UTC', date_trunc('second', CASE WHEN bool_or(package_uploaded_at IS NULL) THEN NULL
                                     ELSE min(package_uploaded_at) END)) AS first_package_uploaded_at
    FROM kept
    WHERE package_name IS NOT NULL
    GROUP BY package_name
)
SELECT * FROM firsts
