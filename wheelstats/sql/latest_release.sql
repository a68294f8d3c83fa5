-- latest_release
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
)
SELECT * FROM latest
