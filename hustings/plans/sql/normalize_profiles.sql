-- Current profile of every candidate account: latest snapshot of an account whose handle matches the
-- roster ignoring case, with the matched candidate's electorate, party and home region.
WITH roster_scan AS (
  SELECT DISTINCT v[1] AS handle, v[2] AS name, v[3] AS home_region, v[4] AS electorate, v[5] AS party
  FROM (SELECT list_transform([screen_name, name, state, electorate, party],
                              lambda x: regexp_replace(x, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS v FROM roster)
  WHERE v[1] <> '' AND v[2] <> '' AND v[3] <> '' AND v[4] <> '' AND v[5] <> '' AND v[1] <> 'NF'
),
roster_keys AS (SELECT lower(handle) AS k, arg_min(handle, handle) AS matched_handle,
                       arg_min(electorate, [handle, name, home_region, electorate, party]) AS electorate,
                       arg_min(party, [handle, name, home_region, electorate, party]) AS party,
                       arg_min(home_region, [handle, name, home_region, electorate, party]) AS home_region
                FROM roster_scan GROUP BY 1),
latest AS (
  SELECT s.*, row_number() OVER (PARTITION BY s.id_str ORDER BY s.observed_at DESC) AS rn
  FROM account_snapshots s WHERE lower(s.screen_name) IN (SELECT k FROM roster_keys))
SELECT l.id_str AS id, l.name, l.screen_name AS handle, replace(l.profile_image_url, '_normal', '') AS avatar,
       k.electorate, k.party, k.home_region,
       l.friends_count AS friends, l.followers_count AS followers, l.listed_count AS listed,
       l.statuses_count AS lifetime_posts, (try_strptime(regexp_replace(l.created_at, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[^\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '%b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC') AS created_at, l.location, l.description
FROM latest l JOIN roster_keys k ON lower(l.screen_name) = k.k
WHERE l.rn = 1
