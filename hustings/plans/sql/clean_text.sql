-- Each archived post's full text with mentions (@ + ASCII letters or digits), every character other than an
-- ASCII letter, digit, space or tab, and URLs (word characters, ://, up to Unicode white space) replaced by a
-- space, tried in that order at each position; then runs of spaces collapsed and the ends trimmed.
SELECT ingest_seq,
       regexp_replace(regexp_replace(regexp_replace(full_text,
         '@[A-Za-z0-9]+|[^A-Za-z0-9 \t]|[\p{L}\p{M}\p{Nd}\p{Pc}]+://[^\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'),
         '[ \t]+', ' ', 'g'), '^ | $', '', 'g') AS clean
FROM post_archive
