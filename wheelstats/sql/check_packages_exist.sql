-- check_packages_exist
WITH
typed AS (SELECT edit_id, lower(regexp_replace(package_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g')) AS name FROM package_edits)
SELECT edit_id, name, name IN (SELECT package_name FROM served_packages WHERE package_name IS NOT NULL) AS found FROM typed
