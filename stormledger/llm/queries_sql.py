"""DuckDB SQL equivalents of the corpus queries, limited to the parts that SQL can express."""

REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), filled AS (
    SELECT doc_id, number, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content,
           len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), runs AS (
    SELECT doc_id, number AS first, max(number) OVER w AS last, list(content) OVER w AS run, sum(words) OVER w AS size
    FROM filled, range(3) AS lengths(further)
    WINDOW w AS (PARTITION BY doc_id, further ORDER BY number ROWS BETWEEN CURRENT ROW AND further FOLLOWING)
    QUALIFY len(run) = further + 1
), later AS (
    SELECT * FROM runs WHERE len(run) = 3 OR size >= 50
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(first, last + 1)) AS number, true AS gone FROM later
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS rest,
           count(*) AS n_lines, count(gone) AS n_removed
    FROM lines LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, coalesce(rest, text) AS text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

# Quality filter results, excluding the learned rules.
QUALITY_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, word, lead(word) OVER w AS second, lead(word, 2) OVER w AS third
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), twice AS (
    SELECT * FROM windows WHERE third IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS covered FROM twice) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""

# Document log-likelihoods, excluding the subword model. The empty token marks the end of a text.
WORD_COUNT_SCORES_SQL = r"""
WITH checksums AS (
    SELECT *, xor(4294967295, list_reduce(
        flatten([[(ascii(digit)::BIGINT >> shift) & 1 FOR shift IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
        lambda crc, next: xor(crc >> 1, (xor(crc, next) & 1) * 3988292384), 4294967295)) AS crc32
    FROM documents
), tokens AS (
    SELECT doc_id, crc32 % 10 = 0 AS held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM checksums
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""
