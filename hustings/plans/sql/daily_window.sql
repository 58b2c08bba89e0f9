-- Report day of every archived row: the UTC date of its post time plus 10 hours.
SELECT ingest_seq, id_str AS id, ts, CAST(ts + INTERVAL 10 HOUR AS DATE) AS report_day
FROM (SELECT ingest_seq, id_str, (try_strptime(regexp_replace(created_at, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[^\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '%b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC') AS ts FROM post_archive)
