-- decode_requests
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
)
SELECT request_id, timezone('UTC', requested_at) AS requested_at, current_url,
       s_packages AS packages, s_range AS time_range, s_show AS show_percentage, error
FROM decoded
