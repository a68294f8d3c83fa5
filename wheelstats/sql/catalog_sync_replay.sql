-- catalog_sync_replay
WITH
t0 AS (
    SELECT package_name, latest_package_version, package_summary, package_home_page, package_download_url,
           timezone('UTC', package_uploaded_at) AS package_uploaded_at, timezone('UTC', synced_at) AS synced_at
    FROM served_packages
),
staged1 AS (
    SELECT lower(name) AS package_name, version AS package_version, summary AS package_summary,
           home_page AS package_home_page, download_url AS package_download_url,
           upload_time AS package_uploaded_at, filename AS package_filename
    FROM distributions
    WHERE upload_time IS NULL OR upload_time < TIMESTAMPTZ '2024-10-01 00:00:00+00'
),
kept1 AS (
    SELECT * FROM staged1
    QUALIFY row_number() OVER (
        PARTITION BY package_name, package_version
        ORDER BY package_uploaded_at DESC NULLS LAST, package_filename DESC NULLS LAST) = 1
),
latest1 AS (
    SELECT package_name, package_version AS latest_package_version, package_summary,
           package_home_page, package_download_url,
           timezone('UTC', date_trunc('second', package_uploaded_at)) AS package_uploaded_at
    FROM kept1
    WHERE package_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY package_name
        ORDER BY package_uploaded_at DESC NULLS LAST, package_version DESC NULLS LAST) = 1
),
changes1 AS (
    SELECT l.*, TIMESTAMP '2024-10-01 00:00:00' AS synced_at
    FROM latest1 l
    WHERE l.package_uploaded_at > (
        SELECT COALESCE(max(package_uploaded_at), TIMESTAMP '1900-01-01 00:00:00') FROM t0)
),
ok1 AS (
    SELECT (SELECT count(*) FROM changes1) > 0
       AND (SELECT count(*) FROM changes1
            WHERE package_name IS NULL OR latest_package_version IS NULL OR package_uploaded_at IS NULL) = 0
       AND (SELECT count(*) FROM (SELECT package_name FROM changes1 GROUP BY 1 HAVING count(*) > 1)) = 0
           AS applied
),
t1 AS (
    SELECT t.* FROM t0 t, ok1
    WHERE NOT ok1.applied OR t.package_name NOT IN (SELECT package_name FROM changes1)
    UNION ALL
    SELECT c.* FROM changes1 c, ok1 WHERE ok1.applied
),
staged2 AS (
    SELECT lower(name) AS package_name, version AS package_version, summary AS package_summary,
           home_page AS package_home_page, download_url AS package_download_url,
           upload_time AS package_uploaded_at, filename AS package_filename
    FROM distributions
    WHERE upload_time IS NULL OR upload_time < TIMESTAMPTZ '2024-11-01 00:00:00+00'
),
kept2 AS (
    SELECT * FROM staged2
    QUALIFY row_number() OVER (
        PARTITION BY package_name, package_version
        ORDER BY package_uploaded_at DESC NULLS LAST, package_filename DESC NULLS LAST) = 1
),
latest2 AS (
    SELECT package_name, package_version AS latest_package_version, package_summary,
           package_home_page, package_download_url,
           timezone('UTC', date_trunc('second', package_uploaded_at)) AS package_uploaded_at
    FROM kept2
    WHERE package_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY package_name
        ORDER BY package_uploaded_at DESC NULLS LAST, package_version DESC NULLS LAST) = 1
),
changes2 AS (
    SELECT l.*, TIMESTAMP '2024-11-01 00:00:00' AS synced_at
    FROM latest2 l
    WHERE l.package_uploaded_at > (
        SELECT COALESCE(max(package_uploaded_at), TIMESTAMP '1900-01-01 00:00:00') FROM t1)
),
ok2 AS (
    SELECT (SELECT count(*) FROM changes2) > 0
       AND (SELECT count(*) FROM changes2
            WHERE package_name IS NULL OR latest_package_version IS NULL OR package_uploaded_at IS NULL) = 0
       AND (SELECT count(*) FROM (SELECT package_name FROM changes2 GROUP BY 1 HAVING count(*) > 1)) = 0
           AS applied
),
t2 AS (
    SELECT t.* FROM t1 t, ok2
    WHERE NOT ok2.applied OR t.package_name NOT IN (SELECT package_name FROM changes2)
    UNION ALL
    SELECT c.* FROM changes2 c, ok2 WHERE ok2.applied
),
staged3 AS (
    SELECT lower(name) AS package_name, version AS package_version, summary AS package_summary,
           home_page AS package_home_page, download_url AS package_download_url,
           upload_time AS package_uploaded_at, filename AS package_filename
    FROM distributions
    WHERE upload_time IS NULL OR upload_time < TIMESTAMPTZ '2024-12-01 00:00:00+00'
),
kept3 AS (
    SELECT * FROM staged3
    QUALIFY row_number() OVER (
        PARTITION BY package_name, package_version
        ORDER BY package_uploaded_at DESC NULLS LAST, package_filename DESC NULLS LAST) = 1
),
latest3 AS (
    SELECT package_name, package_version AS latest_package_version, package_summary,
           package_home_page, package_download_url,
           timezone('UTC', date_trunc('second', package_uploaded_at)) AS package_uploaded_at
    FROM kept3
    WHERE package_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY package_name
        ORDER BY package_uploaded_at DESC NULLS LAST, package_version DESC NULLS LAST) = 1
),
changes3 AS (
    SELECT l.*, TIMESTAMP '2024-12-01 00:00:00' AS synced_at
    FROM latest3 l
    WHERE l.package_uploaded_at > (
        SELECT COALESCE(max(package_uploaded_at), TIMESTAMP '1900-01-01 00:00:00') FROM t2)
),
ok3 AS (
    SELECT (SELECT count(*) FROM changes3) > 0
       AND (SELECT count(*) FROM changes3
            WHERE package_name IS NULL OR latest_package_version IS NULL OR package_uploaded_at IS NULL) = 0
       AND (SELECT count(*) FROM (SELECT package_name FROM changes3 GROUP BY 1 HAVING count(*) > 1)) = 0
           AS applied
),
t3 AS (
    SELECT t.* FROM t2 t, ok3
    WHERE NOT ok3.applied OR t.package_name NOT IN (SELECT package_name FROM changes3)
    UNION ALL
    SELECT c.* FROM changes3 c, ok3 WHERE ok3.applied
),
staged4 AS (
    SELECT lower(name) AS package_name, version AS package_version, summary AS package_summary,
           home_page AS package_home_page, download_url AS package_download_url,
           upload_time AS package_uploaded_at, filename AS package_filename
    FROM distributions
    WHERE upload_time IS NULL OR upload_time < TIMESTAMPTZ '2025-01-01 00:00:00+00'
),
kept4 AS (
    SELECT * FROM staged4
    QUALIFY row_number() OVER (
        PARTITION BY package_name, package_version
        ORDER BY package_uploaded_at DESC NULLS LAST, package_filename DESC NULLS LAST) = 1
),
latest4 AS (
    SELECT package_name, package_version AS latest_package_version, package_summary,
           package_home_page, package_download_url,
           timezone('UTC', date_trunc('second', package_uploaded_at)) AS package_uploaded_at
    FROM kept4
    WHERE package_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY package_name
        ORDER BY package_uploaded_at DESC NULLS LAST, package_version DESC NULLS LAST) = 1
),
changes4 AS (
    SELECT l.*, TIMESTAMP '2025-01-01 00:00:00' AS synced_at
    FROM latest4 l
    WHERE l.package_uploaded_at > (
        SELECT COALESCE(max(package_uploaded_at), TIMESTAMP '1900-01-01 00:00:00') FROM t3)
),
ok4 AS (
    SELECT (SELECT count(*) FROM changes4) > 0
       AND (SELECT count(*) FROM changes4
            WHERE package_name IS NULL OR latest_package_version IS NULL OR package_uploaded_at IS NULL) = 0
       AND (SELECT count(*) FROM (SELECT package_name FROM changes4 GROUP BY 1 HAVING count(*) > 1)) = 0
           AS applied
),
t4 AS (
    SELECT t.* FROM t3 t, ok4
    WHERE NOT ok4.applied OR t.package_name NOT IN (SELECT package_name FROM changes4)
    UNION ALL
    SELECT c.* FROM changes4 c, ok4 WHERE ok4.applied
)
SELECT package_name, latest_package_version, package_summary, package_home_page, package_download_url, package_uploaded_at, synced_at FROM t4
