-- Mentioned handles of each archived post, in order with repeats.
SELECT ingest_seq, coalesce(list_transform(entities.user_mentions, lambda m: m.screen_name), []::VARCHAR[]) AS mentions
FROM post_archive
