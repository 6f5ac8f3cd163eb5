-- Listing keys typed into seen marks: comma-separated, trimmed, empty tokens
-- dropped, read in order up to the first token that is not a 64-bit integer.
WITH marks AS (
    SELECT * FROM seen_marks QUALIFY row_number() OVER (PARTITION BY mark_id ORDER BY marked_at) = 1
), parts AS (
    SELECT mark_id, marked_at, unnest(string_split(id_text, ',')) AS raw, generate_subscripts(string_split(id_text, ','), 1) AS i
    FROM marks WHERE id_text IS NOT NULL
), tokens AS (
    SELECT mark_id, marked_at, i,
           regexp_replace(raw, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS tok
    FROM parts
), numbered AS (
    SELECT mark_id, marked_at, tok,
           row_number() OVER (PARTITION BY mark_id ORDER BY i) AS ord,
           regexp_full_match(tok, '[+-]?[0-9]+') AND TRY_CAST(tok AS BIGINT) IS NOT NULL AS valid
    FROM tokens WHERE tok <> ''
), cut AS (
    SELECT *, min(CASE WHEN NOT valid THEN ord END) OVER (PARTITION BY mark_id) AS first_bad
    FROM numbered
)
SELECT mark_id, marked_at, CAST(ord AS INTEGER) AS ord, CAST(tok AS BIGINT) AS ouId
FROM cut
WHERE first_bad IS NULL OR ord < first_bad
