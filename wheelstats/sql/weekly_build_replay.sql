-- weekly_build_replay
WITH
counts AS (
    SELECT project AS package_name,
           CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS package_downloaded_week,
           CAST(count(*) AS BIGINT) AS downloads
    FROM download_events
    WHERE "timestamp" >= TIMESTAMPTZ '2023-01-02 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-12-30 00:00:00+00'
    GROUP BY ALL
)
SELECT * FROM counts
