-- Per report day from 2019-04-14 to 2019-05-25 (day D covers [D-1 14:00, D 14:00) UTC): five most frequent tags.
WITH roster_scan AS (
  SELECT DISTINCT v[1] AS handle, v[2] AS name, v[3] AS home_region, v[4] AS electorate, v[5] AS party
  FROM (SELECT list_transform([screen_name, name, state, electorate, party],
                              lambda x: regexp_replace(x, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS v FROM roster)
  WHERE v[1] <> '' AND v[2] <> '' AND v[3] <> '' AND v[4] <> '' AND v[5] <> '' AND v[1] <> 'NF'
),
roster_keys AS (SELECT lower(handle) AS k, min(handle) AS matched_handle,
                       arg_min(party, handle) AS party FROM roster_scan GROUP BY 1),
profiles AS (
  SELECT DISTINCT screen_name AS handle FROM (
    SELECT s.screen_name, row_number() OVER (PARTITION BY s.id_str ORDER BY s.observed_at DESC) AS rn
    FROM account_snapshots s JOIN roster_keys ON lower(s.screen_name) = roster_keys.k)
  WHERE rn = 1),
candidate_posts AS (
  SELECT * FROM (
    SELECT p.id_str AS id, p.user.screen_name AS author, try_strptime(regexp_replace(created_at, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[^\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '%b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC' AS ts,
           CASE WHEN p.retweeted_status IS NOT NULL
                THEN 'RT @' || coalesce(p.retweeted_status.user.screen_name, '') || ': ' || coalesce(p.retweeted_status.full_text, '')
                ELSE p.full_text END AS text,
           p.favorite_count AS likes, p.retweet_count AS reposts,
           list_sort(list_distinct(list_filter(list_concat(
             coalesce(list_transform(p.entities.hashtags, lambda h: h.text), []::VARCHAR[]),
             coalesce(list_transform(p.retweeted_status.entities.hashtags, lambda h: h.text), []::VARCHAR[])),
             lambda t: t IS NOT NULL))) AS hashtags,
           roster_keys.party,
           row_number() OVER (PARTITION BY p.id_str ORDER BY p.ingest_seq DESC) AS rn
    FROM post_archive p JOIN roster_keys ON lower(p.user.screen_name) = roster_keys.k
    WHERE try_strptime(regexp_replace(created_at, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[^\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '%b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC' >= TIMESTAMP '2019-04-13 14:00:00')
  WHERE rn = 1),
days AS (SELECT CAST(ts + INTERVAL 10 HOUR AS DATE) AS report_day, hashtags FROM candidate_posts
         WHERE ts >= TIMESTAMP '2019-04-13 14:00:00' AND ts < TIMESTAMP '2019-05-25 14:00:00'),
counts AS (SELECT report_day, lower(tag) AS tag, count(*) AS n
           FROM (SELECT report_day, unnest(hashtags) AS tag FROM days) WHERE tag IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT report_day, tag, n, row_number() OVER (PARTITION BY report_day ORDER BY n DESC, tag) AS rank FROM counts)
SELECT report_day, CAST(rank AS INTEGER) AS rank, tag, CAST(n AS BIGINT) AS n FROM ranked WHERE rank <= 5
