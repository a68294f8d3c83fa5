WITH files AS (
    SELECT DISTINCT lower(name) AS package_name, version, filename, upload_time FROM distributions WHERE name IS NOT NULL
),
releases AS (
    SELECT package_name, version, min(upload_time) AS released_at
    FROM files GROUP BY ALL HAVING min(upload_time) IS NOT NULL
),
owners AS (SELECT DISTINCT filename, package_name, version FROM files),
loaded AS (
    SELECT r.package_name, e.timestamp, r.released_at
    FROM download_events e
    JOIN owners o ON o.filename = e.file.filename
    JOIN releases r USING (package_name, version)
),
marked AS (
    SELECT l.*, EXISTS (
        SELECT 1 FROM releases n
        WHERE n.package_name = l.package_name AND n.released_at > l.released_at AND n.released_at <= l.timestamp
    ) AS outdated
    FROM loaded l
)
SELECT package_name, date_trunc('week', timestamp)::DATE AS week, count(*) AS downloads,
       count(*) FILTER (outdated) AS outdated_downloads, count(*) FILTER (outdated) / count(*) AS outdated_share
FROM marked GROUP BY ALL
