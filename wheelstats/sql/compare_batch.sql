-- compare_batch
WITH
items AS (
    SELECT r.*, row_number() OVER () AS rid,
           list_transform(
               list_filter(
                   list_filter(string_split(CASE WHEN instr(current_url, '?') > 0 THEN substr(current_url, instr(current_url, '?') + 1) ELSE '' END, '&'), lambda x: instr(x, '=') > 0),
                   lambda x: substr(x, instr(x, '=') + 1) <> ''),
               lambda x: {'k': coalesce(try(url_decode(replace(split_part(x, '=', 1), '+', ' '))), replace(split_part(x, '=', 1), '+', ' ')), 'v': coalesce(try(url_decode(replace(substr(x, instr(x, '=') + 1), '+', ' '))), replace(substr(x, instr(x, '=') + 1), '+', ' '))}) AS kv
    FROM page_requests r
),
raw_state AS (
    SELECT *,
           list_transform(list_filter(kv, lambda p: p.k = 'packages'),
                          lambda p: lower(regexp_replace(p.v, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'))) AS raw_packages,
           coalesce(struct_extract(list_extract(list_filter(kv, lambda p: p.k = 'time_range'), 1), 'v'), '3months') AS raw_range,
           struct_extract(list_extract(list_filter(kv, lambda p: p.k = 'show_percentage'), 1), 'v') AS raw_show
    FROM items
),
state AS (
    SELECT *,
           CASE WHEN raw_range NOT IN ('1month', '3months', '6months', '1year', '2years', '5years', 'allTime', 'allTimeCumulative', 'allTimeCumulativeAlignTimeline') THEN 'invalid_time_range'
                WHEN raw_show IS NOT NULL AND raw_show <> 'on' THEN 'invalid_show_percentage' END AS error
    FROM raw_state
),
decoded AS (
    SELECT *,
           CASE WHEN error IS NULL THEN raw_packages ELSE CAST([] AS VARCHAR[]) END AS s_packages,
           CASE WHEN error IS NULL THEN raw_range ELSE '3months' END AS s_range,
           CASE WHEN error IS NULL THEN raw_show END AS s_show
    FROM state
),
resolved AS (
    SELECT *,
           CASE WHEN time_range IS NOT NULL AND time_range NOT IN ('1month', '3months', '6months', '1year', '2years', '5years', 'allTime', 'allTimeCumulative', 'allTimeCumulativeAlignTimeline') THEN 'invalid_time_range'
                WHEN show_percentage IS NOT NULL AND show_percentage <> 'on' THEN 'invalid_show_percentage'
                ELSE error END AS r_error,
           coalesce(time_range, s_range) AS r_range,
           CASE WHEN route = 'graph' AND len(s_packages) = 1 THEN NULL
                WHEN show_percentage IS NOT NULL OR (route = 'graph' AND hx_trigger = 'show-percentage')
                    THEN show_percentage
                ELSE s_show END AS r_flag
    FROM decoded
),
wanted AS (
    SELECT rid, request_id, timezone('UTC', requested_at) AS requested_at, r_range, r_flag,
           CASE r_range
                WHEN '1month' THEN CAST(date_trunc('week', CAST(DATE '2024-09-04' - INTERVAL 1 MONTH AS DATE)) AS DATE)
                WHEN '3months' THEN CAST(date_trunc('week', CAST(DATE '2024-09-04' - INTERVAL 3 MONTH AS DATE)) AS DATE)
                WHEN '6months' THEN CAST(date_trunc('week', CAST(DATE '2024-09-04' - INTERVAL 6 MONTH AS DATE)) AS DATE)
                WHEN '1year' THEN CAST(date_trunc('week', CAST(DATE '2024-09-04' - INTERVAL 12 MONTH AS DATE)) AS DATE)
                WHEN '2years' THEN CAST(date_trunc('week', CAST(DATE '2024-09-04' - INTERVAL 24 MONTH AS DATE)) AS DATE)
                WHEN '5years' THEN CAST(date_trunc('week', CAST(DATE '2024-09-04' - INTERVAL 60 MONTH AS DATE)) AS DATE)
                ELSE DATE '2015-12-28' END AS w_start,
           CAST(date_trunc('week', DATE '2024-09-04') AS DATE) AS w_end,
           unnest(list_distinct(s_packages)) AS package
    FROM resolved
    WHERE r_error IS NULL AND len(s_packages) > 0
),
joined AS (
    SELECT w.*, s.package_downloaded_week AS week, s.downloads, s.cumulative_downloads,
           s.weeks_since_first_distribution,
           CAST(s.downloads AS DOUBLE) / NULLIF(sum(s.downloads) OVER (PARTITION BY w.rid, s.package_downloaded_week), 0)
               AS percentage_of_total_downloads
    FROM wanted w JOIN served_downloads s
      ON s.package_name = w.package AND s.package_downloaded_week >= w.w_start AND s.package_downloaded_week < w.w_end
)
SELECT request_id, requested_at, package, week, downloads, percentage_of_total_downloads,
       cumulative_downloads, weeks_since_first_distribution
FROM joined
