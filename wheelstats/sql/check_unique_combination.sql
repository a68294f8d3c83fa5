-- check_unique_combination
WITH
staged AS (SELECT lower(name) AS package_name, version AS package_version FROM distributions)
SELECT package_name, package_version, CAST(count(*) AS BIGINT) AS n_records
FROM staged GROUP BY package_name, package_version HAVING count(*) > 1
