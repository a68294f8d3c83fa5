-- apply_selection_edits
WITH
items AS (
    SELECT r.*, row_number() OVER () AS rid,
           list_transform(
               list_filter(
                   list_filter(string_split(CASE WHEN instr(current_url, '?') > 0 THEN substr(current_url, instr(current_url, '?') + 1) ELSE '' END, '&'), lambda x: instr(x, '=') > 0),
                   lambda x: substr(x, instr(x, '=') + 1) <> ''),
               lambda x: {'k': coalesce(try(url_decode(replace(split_part(x, '=', 1), '+', ' '))), replace(split_part(x, '=', 1), '+', ' ')), 'v': coalesce(try(url_decode(replace(substr(x, instr(x, '=') + 1), '+', ' '))), replace(substr(x, instr(x, '=') + 1), '+', ' '))}) AS kv
    FROM package_edits r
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
edits AS (
    SELECT d.*, lower(regexp_replace(package_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g')) AS name
    FROM decoded d
),
flagged AS (
    SELECT e.*, (e.name <> '' AND e.name IN (SELECT package_name FROM served_packages)) AS found,
           list_contains(e.s_packages, e.name) AS listed,
           list_position(e.s_packages, e.name) AS pos
    FROM edits e
),
outcome AS (
    SELECT *,
           CASE WHEN error IS NOT NULL THEN 'bad_request'
                WHEN action = 'remove' THEN CASE WHEN listed THEN 'removed' ELSE 'absent' END
                WHEN action = 'check' AND name = '' THEN 'accepted'
                WHEN listed THEN 'duplicate'
                WHEN NOT found THEN 'not_found'
                ELSE 'accepted' END AS status
    FROM flagged
),
after AS (
    SELECT *,
           CASE WHEN action = 'add' AND status = 'accepted' THEN list_append(s_packages, name)
                WHEN action = 'remove' AND pos IS NOT NULL
                    THEN list_concat(list_slice(s_packages, 1, pos - 1), list_slice(s_packages, pos + 1, len(s_packages)))
                ELSE s_packages END AS new_packages,
           (action = 'add' AND status = 'accepted') OR action = 'remove' AS changed
    FROM outcome
),
final AS (
    SELECT *, CASE WHEN changed AND len(new_packages) = 1 THEN NULL ELSE s_show END AS new_show
    FROM after
)
SELECT edit_id, new_packages AS packages, s_range AS time_range, new_show AS show_percentage
FROM final
WHERE (action = 'add' AND status = 'accepted') OR (action = 'remove' AND status <> 'bad_request')
