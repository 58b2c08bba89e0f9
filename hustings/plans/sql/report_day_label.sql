-- Distinct report days of archived posts (date of the UTC time plus 10 hours) with their labels.
SELECT DISTINCT d AS report_day, strftime(d, '%b-%d-%Y') AS label
FROM (SELECT CAST((try_strptime(regexp_replace(created_at, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[^\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '%b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC') + INTERVAL 10 HOUR AS DATE) AS d FROM post_archive)
WHERE d IS NOT NULL
