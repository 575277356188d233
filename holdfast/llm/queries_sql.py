"""DuckDB reference queries for the results, or result columns, that do not depend on a trained model."""

_WORDS_TEMPLATE = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWER_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TEXT_EXPR = "coalesce(text, '')"
_LOWER_WORDS_EXPR = _WORDS_TEMPLATE.format(_LOWER_TEMPLATE.format(_TEXT_EXPR))

# DuckDB has no CRC-32 function, so compute it bit by bit over the id string using the reflected polynomial.
_ID_BITS_EXPR = "flatten([[(ascii(digit) >> place) & 1 FOR place IN range(8)] FOR digit IN string_split(doc_id::TEXT, '')])"
_ID_CRC_EXPR = f"""xor({0xFFFFFFFF}, list_reduce(
    [{0xFFFFFFFF}] || {_ID_BITS_EXPR}, lambda crc, next: xor(crc >> 1, xor(crc & 1, next) * {0xEDB88320})
))"""

LINE_DEDUP_SQL = rf"""
WITH split AS (
    SELECT doc_id, string_split({_TEXT_EXPR}, chr(10)) AS lines FROM documents
), lines AS (
    SELECT *, {_LOWER_TEMPLATE.format(r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')")} AS key
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split)
), common AS (
    SELECT key, true AS dropped FROM lines WHERE key != '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), '')) AS kept_sha256
FROM lines LEFT JOIN common USING (key) GROUP BY doc_id
"""

NEAR_DEDUP_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, greatest(len(words) - 2, least(len(words), 1)) + 1), lambda i: array_to_string(words[i:i + 2], ' ')
    )) AS shingles
    FROM (SELECT doc_id, {_LOWER_WORDS_EXPR} AS words FROM documents)
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, {_ID_CRC_EXPR} % 7 = 2 AS held_out, unnest({_LOWER_WORDS_EXPR} || [' ']) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT CAST(sum(seen) AS BIGINT) FROM counts) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""

TEXT_STATISTICS_SQL = rf"""
WITH split AS (
    SELECT doc_id, {_TEXT_EXPR} AS text, {_WORDS_TEMPLATE.format(_TEXT_EXPR)} AS words,
        list_filter(string_split({_TEXT_EXPR}, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS gram
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, count(DISTINCT covered) AS n FROM (
        SELECT doc_id, unnest(range(place, place + 3)) AS covered
        FROM (SELECT * FROM windows QUALIFY count(gram) OVER (PARTITION BY doc_id, gram) > 1)
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)
"""
