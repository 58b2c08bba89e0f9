-- For each report day 2019-04-14..2019-05-25, every post (first fetch per id) with
-- 2019-04-13 14:00 <= ts < that day at 14:00 UTC.
WITH posts AS (
  SELECT id, ts FROM (
    SELECT id_str AS id, (try_strptime(regexp_replace(created_at, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[^\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '%b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC') AS ts,
           row_number() OVER (PARTITION BY id_str ORDER BY ingest_seq) AS rn
    FROM post_archive) WHERE rn = 1),
days AS (SELECT CAST(d AS DATE) AS report_day FROM range(DATE '2019-04-14', DATE '2019-05-26', INTERVAL 1 DAY) t(d))
SELECT days.report_day, posts.id, posts.ts
FROM days JOIN posts
  ON posts.ts >= TIMESTAMP '2019-04-13 14:00:00'
 AND posts.ts < CAST(days.report_day AS TIMESTAMP) + INTERVAL 14 HOUR
