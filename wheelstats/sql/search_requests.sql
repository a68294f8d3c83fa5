-- search_requests
WITH
typed AS (SELECT search_id, lower(regexp_replace(term, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g')) AS prefix FROM search_terms),
matched AS (
    SELECT t.search_id, p.package_name, p.package_summary
    FROM typed t JOIN served_packages p ON p.package_name LIKE t.prefix || '%'
    WHERE t.prefix <> ''
)
SELECT search_id, package_name, package_summary FROM matched
QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY package_name) <= 10
