-- Keys of the stored daily report for 2019-05-19..2019-05-25 after writing it twice: one row per day and
-- profile handle (kind candidate) and per day and party among the profiles (kind party).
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
  SELECT s.screen_name, row_number() OVER (PARTITION BY s.id_str ORDER BY s.observed_at DESC) AS rn
  FROM account_snapshots s WHERE lower(s.screen_name) IN (SELECT k FROM roster_keys)),
profiles AS (SELECT l.screen_name AS handle, k.party FROM latest l JOIN roster_keys k ON lower(l.screen_name) = k.k
             WHERE l.rn = 1),
days AS (SELECT CAST(d AS DATE) AS report_day FROM range(DATE '2019-05-19', DATE '2019-05-26', INTERVAL 1 DAY) t(d))
SELECT days.report_day, 'candidate' AS kind, p.handle AS name FROM days CROSS JOIN profiles p
UNION ALL
SELECT days.report_day, 'party' AS kind, q.party AS name FROM days CROSS JOIN (SELECT DISTINCT party FROM profiles) q
