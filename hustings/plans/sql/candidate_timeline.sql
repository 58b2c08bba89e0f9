-- Archive rows written by a candidate (ignoring case) at or after 2019-04-13 14:00 UTC.
WITH roster_scan AS (
  SELECT DISTINCT v[1] AS handle, v[2] AS name, v[3] AS home_region, v[4] AS electorate, v[5] AS party
  FROM (SELECT list_transform([screen_name, name, state, electorate, party],
                              lambda x: regexp_replace(x, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS v FROM roster)
  WHERE v[1] <> '' AND v[2] <> '' AND v[3] <> '' AND v[4] <> '' AND v[5] <> '' AND v[1] <> 'NF'
)
SELECT ingest_seq, id_str FROM post_archive
WHERE lower(user.screen_name) IN (SELECT lower(handle) FROM roster_scan)
  AND try_strptime(regexp_replace(created_at, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[^\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '%b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC' >= TIMESTAMP '2019-04-13 14:00:00'
