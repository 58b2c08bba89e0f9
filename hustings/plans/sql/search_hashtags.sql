-- Archive rows carrying (own tags, ignoring case) one of the candidates' five most used tags since the
-- campaign origin, created at or after 2019-04-13 14:00 UTC.
WITH roster_scan AS (
  SELECT DISTINCT v[1] AS handle, v[2] AS name, v[3] AS home_region, v[4] AS electorate, v[5] AS party
  FROM (SELECT list_transform([screen_name, name, state, electorate, party],
                              lambda x: regexp_replace(x, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS v FROM roster)
  WHERE v[1] <> '' AND v[2] <> '' AND v[3] <> '' AND v[4] <> '' AND v[5] <> '' AND v[1] <> 'NF'
),
candidate_posts AS (
  SELECT * FROM (
    SELECT p.id_str AS id, (try_strptime(regexp_replace(p.created_at, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[^\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '%b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC') AS ts,
           list_sort(list_distinct(list_filter(list_concat(
             coalesce(list_transform(p.entities.hashtags, lambda h: h.text), []::VARCHAR[]),
             coalesce(list_transform(p.retweeted_status.entities.hashtags, lambda h: h.text), []::VARCHAR[])),
             lambda t: t IS NOT NULL))) AS hashtags,
           row_number() OVER (PARTITION BY p.id_str ORDER BY p.ingest_seq DESC) AS rn
    FROM post_archive p WHERE lower(p.user.screen_name) IN (SELECT lower(handle) FROM roster_scan)
      AND (try_strptime(regexp_replace(p.created_at, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[^\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '%b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC') >= TIMESTAMP '2019-04-13 14:00:00')
  WHERE rn = 1),
counts AS (SELECT lower(tag) AS tag, count(*) AS n
           FROM (SELECT unnest(hashtags) AS tag FROM candidate_posts) WHERE tag IS NOT NULL GROUP BY 1),
top AS (SELECT tag FROM counts ORDER BY n DESC, tag LIMIT 5)
SELECT ingest_seq, id_str FROM post_archive p
WHERE (try_strptime(regexp_replace(p.created_at, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[^\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '%b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC') >= TIMESTAMP '2019-04-13 14:00:00'
  AND EXISTS (SELECT 1 FROM (SELECT unnest(p.entities.hashtags) AS h) u WHERE lower(u.h.text) IN (SELECT tag FROM top))
