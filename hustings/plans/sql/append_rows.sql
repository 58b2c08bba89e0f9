-- The stored cache plus each geocoded mention location the cache does not hold (null keys never match).
WITH roster_scan AS (
  SELECT DISTINCT v[1] AS handle, v[2] AS name, v[3] AS home_region, v[4] AS electorate, v[5] AS party
  FROM (SELECT list_transform([screen_name, name, state, electorate, party],
                              lambda x: regexp_replace(x, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS v FROM roster)
  WHERE v[1] <> '' AND v[2] <> '' AND v[3] <> '' AND v[4] <> '' AND v[5] <> '' AND v[1] <> 'NF'
),
handles AS (SELECT DISTINCT lower(handle) AS h FROM roster_scan),
lines AS (
  SELECT arrival_seq, value FROM stream_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND NOT list_contains(json_keys(value), 'limit')),
stream_posts AS (
  SELECT arrival_seq,
         json_extract_string(value, '$.id_str') AS id,
         json_extract_string(value, '$.user.screen_name') AS author,
         json_extract_string(value, '$.created_at') AS created_at,
         coalesce(json_extract_string(value, '$.entities.user_mentions[*].screen_name'), []::VARCHAR[]) AS mentions,
         json_extract_string(value, '$.user.location') AS location
  FROM lines
  WHERE json_extract_string(value, '$.id_str') IS NOT NULL
    AND json_extract_string(value, '$.created_at') IS NOT NULL
    AND json_extract_string(value, '$.text') IS NOT NULL
    AND json_extract_string(value, '$.user.screen_name') IS NOT NULL
    AND json_type(value, '$.entities') = 'OBJECT'),
stream_first AS (
  SELECT id, author, (try_strptime(regexp_replace(created_at, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[^\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '%b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC') AS ts, mentions, location FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival_seq) AS rn FROM stream_posts
    WHERE EXISTS (SELECT 1 FROM (SELECT unnest(mentions) AS m) u WHERE lower(u.m) IN (SELECT h FROM handles)))
  WHERE rn = 1),
archive_latest AS (
  SELECT id, author, ts, mentions, location FROM (
    SELECT p.id_str AS id, p.user.screen_name AS author, (try_strptime(regexp_replace(p.created_at, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[^\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '%b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC') AS ts,
           coalesce(list_transform(p.entities.user_mentions, lambda m: m.screen_name), []::VARCHAR[]) AS mentions,
           p.user.location AS location,
           row_number() OVER (PARTITION BY p.id_str ORDER BY p.ingest_seq DESC) AS rn
    FROM post_archive p
    WHERE lower(p.in_reply_to_screen_name) IN (SELECT h FROM handles)
       OR EXISTS (SELECT 1 FROM (SELECT unnest(p.entities.user_mentions) AS m) u
                  WHERE lower(u.m.screen_name) IN (SELECT h FROM handles)))
  WHERE rn = 1),
mention_table AS (
  SELECT * FROM archive_latest
  UNION ALL
  SELECT * FROM stream_first WHERE id NOT IN (SELECT id FROM archive_latest)),
roster_keys AS (SELECT lower(handle) AS k, arg_min(handle, handle) AS matched_handle,
                       arg_min(electorate, [handle, name, home_region, electorate, party]) AS electorate,
                       arg_min(party, [handle, name, home_region, electorate, party]) AS party,
                       arg_min(home_region, [handle, name, home_region, electorate, party]) AS home_region
                FROM roster_scan GROUP BY 1),
profiles AS (
  SELECT DISTINCT screen_name AS handle FROM (
    SELECT s.screen_name, row_number() OVER (PARTITION BY s.id_str ORDER BY s.observed_at DESC) AS rn
    FROM account_snapshots s WHERE lower(s.screen_name) IN (SELECT k FROM roster_keys))
  WHERE rn = 1),
edges AS (
  SELECT DISTINCT t.id, pr.handle, t.ts FROM mention_table t, profiles pr
  WHERE list_contains(t.mentions, pr.handle)),
best AS (SELECT lower(regexp_replace(place, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS k,
                arg_min(lat, [rank::DOUBLE, lat, lng]) AS lat, arg_min(lng, [rank::DOUBLE, lat, lng]) AS lng
         FROM gazetteer GROUP BY 1),
geocoded AS (
  SELECT m.location, b.lat, b.lng
  FROM (SELECT DISTINCT location FROM mention_table WHERE location IS NOT NULL) m
  LEFT JOIN best b ON lower(regexp_replace(m.location, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = b.k)
SELECT location, lat, lng FROM location_cache
UNION ALL
SELECT g.location, g.lat, g.lng FROM geocoded g
WHERE g.location IS NULL OR g.location NOT IN (SELECT location FROM location_cache WHERE location IS NOT NULL)
