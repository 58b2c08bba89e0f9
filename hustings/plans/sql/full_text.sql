-- Repost text rebuilt from the original; length of the post's own text in code points.
SELECT ingest_seq,
       CASE WHEN retweeted_status IS NOT NULL
            THEN 'RT @' || coalesce(retweeted_status.user.screen_name, '') || ': ' || coalesce(retweeted_status.full_text, '')
            ELSE full_text END AS text,
       CAST(length(full_text) AS INTEGER) AS length
FROM post_archive
