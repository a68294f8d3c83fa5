WITH rows AS (
    SELECT date_trunc('week', timestamp)::DATE AS week, country_code, details.installer.name AS installer,
           array_to_string(list_slice(string_split(details.python, '.'), 1, 2), '.') AS python_minor
    FROM download_events
)
SELECT week, country_code, python_minor, installer, grouping(country_code) = 1 AS all_countries,
       grouping(python_minor) = 1 AS all_python_versions, grouping(installer) = 1 AS all_installers, count(*) AS downloads
FROM rows GROUP BY week, CUBE (country_code, python_minor, installer)
