-- The stored post archive, every row once.
SELECT ingest_seq, fetched_at, id_str, created_at, full_text FROM post_archive
