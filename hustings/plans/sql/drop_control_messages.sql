-- Stream lines that are JSON objects without a top-level limit key.
SELECT arrival_seq, value FROM stream_messages
WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND NOT list_contains(json_keys(value), 'limit')
