"""DuckDB reference queries for the jobs in `queries` that can be expressed in SQL."""

from tastemill.llm.frames import WORD
from tastemill.llm.stop_words import STOP_WORDS

JUDGE_BY_RULES = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '{WORD}') AS words,
        list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '{WORD}')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT doc_id, place, word, lead(word) OVER w AS second, lead(word, 2) OVER w AS third
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS places
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeated) GROUP BY doc_id
), judged AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(places, 0) AS n_repeat_words,
        concat_ws(',',
            if(n_words < 50, 'too_short', NULL),
            if(word_chars NOT BETWEEN 3 * n_words AND 12 * n_words, 'odd_word_length', NULL),
            if(10 * n_symbols > n_words, 'many_symbols', NULL),
            if(5 * len(regexp_extract_all(body, '\p{{Lu}}')) > 2 * word_chars,
                'mostly_capitals', NULL),
            if(25 * len(list_filter(words, lambda w: list_contains({list(STOP_WORDS)}, lower(w))))
                < n_words, 'few_stop_words', NULL),
            if(2 * n_repeat_words > n_words, 'repeated_words', NULL),
            if(2 * n_dup_lines > len(lines), 'repeated_lines', NULL),
            if(10 * len(list_filter(lines, lambda l: regexp_matches(l, '^\s*[-*•‣◦]\s')))
                > 9 * len(lines), 'mostly_bullets', NULL),
            if(10 * len(list_filter(lines, lambda l: regexp_matches(l, '(\.\.\.|…) *$')))
                > 3 * len(lines), 'many_ellipses', NULL)
        ) AS broken_rules
    FROM parts LEFT JOIN covered USING (doc_id)
)
SELECT * EXCLUDE (broken_rules), n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    broken_rules = '' AS kept, broken_rules
FROM judged
"""

GROUP_NEAR_DUPLICATES = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{WORD}'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM lowered
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w
    ) AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY a, b
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""
