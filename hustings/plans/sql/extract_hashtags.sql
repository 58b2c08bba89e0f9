-- Distinct own and reposted tags of each archived post, case kept, sorted by code point.
SELECT ingest_seq,
       list_sort(list_distinct(list_filter(list_concat(
         coalesce(list_transform(entities.hashtags, lambda h: h.text), []::VARCHAR[]),
         coalesce(list_transform(retweeted_status.entities.hashtags, lambda h: h.text), []::VARCHAR[])),
         lambda t: t IS NOT NULL))) AS hashtags
FROM post_archive
