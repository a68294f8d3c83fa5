-- check_unique
SELECT filename, CAST(count(*) AS BIGINT) AS n_records
FROM distributions WHERE filename IS NOT NULL GROUP BY filename HAVING count(*) > 1
