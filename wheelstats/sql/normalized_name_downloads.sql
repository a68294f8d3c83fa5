-- normalized_name_downloads
WITH
staged AS (
    SELECT lower(name) AS package_name, version AS package_version, upload_time AS package_uploaded_at,
           filename AS package_filename
    FROM distributions
),
names AS (SELECT DISTINCT package_name FROM staged WHERE package_name IS NOT NULL),
spellings AS (
    SELECT project, CAST(count(*) AS BIGINT) AS downloads FROM download_events
    WHERE project IS NOT NULL GROUP BY project
),
per_name AS (
    SELECT lower(regexp_replace(s.project, '[-_.]+', '-', 'g')) AS normalized_name,
           CAST(count(*) AS BIGINT) AS spellings,
           CAST(sum(s.downloads) AS BIGINT) AS downloads,
           CAST(sum(CASE WHEN n.package_name IS NOT NULL THEN s.downloads ELSE 0 END) AS BIGINT) AS matched_downloads
    FROM spellings s LEFT JOIN names n ON s.project = n.package_name
    GROUP BY 1
)
SELECT p.*, p.normalized_name IN (SELECT lower(regexp_replace(package_name, '[-_.]+', '-', 'g')) FROM names)
           AS in_catalog
FROM per_name p
