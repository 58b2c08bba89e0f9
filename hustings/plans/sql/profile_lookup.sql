-- Latest snapshot of every account whose handle matches a candidate, ignoring case.
WITH roster_scan AS (
  SELECT DISTINCT v[1] AS handle, v[2] AS name, v[3] AS home_region, v[4] AS electorate, v[5] AS party
  FROM (SELECT list_transform([screen_name, name, state, electorate, party],
                              lambda x: regexp_replace(x, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS v FROM roster)
  WHERE v[1] <> '' AND v[2] <> '' AND v[3] <> '' AND v[4] <> '' AND v[5] <> '' AND v[1] <> 'NF'
),
keys AS (SELECT lower(handle) AS k, min(handle) AS matched_handle FROM roster_scan GROUP BY 1),
matched AS (
  SELECT s.*, keys.matched_handle,
         row_number() OVER (PARTITION BY s.id_str ORDER BY s.observed_at DESC) AS rn
  FROM account_snapshots s JOIN keys ON lower(s.screen_name) = keys.k)
SELECT id_str, screen_name, matched_handle, observed_at, followers_count FROM matched WHERE rn = 1
