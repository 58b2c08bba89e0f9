-- Image addresses with every _normal removed.
SELECT id_str, observed_at, profile_image_url, replace(profile_image_url, '_normal', '') AS avatar
FROM account_snapshots
