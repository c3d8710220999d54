"""DuckDB queries for the corpus jobs expressible in SQL, using views named after the tables."""

import string

from ledgerlift.llm.jobs import URL_RULES
from ledgerlift.llm.quality_rules import STOP_WORDS

_WORD = r"'[^\x20\x09-\x0D]+'"
_ASCII_LOWER_ARGS = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"
_STOP_WORDS = sorted({*STOP_WORDS, *map(str.capitalize, STOP_WORDS)})

QUALITY_VERDICTS = rf"""
WITH split AS (
    SELECT doc_id, text, regexp_extract_all(text, {_WORD}) AS words,
           list_filter(string_split(text, chr(10)), lambda l: regexp_matches(l, {_WORD})) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), windows AS (
    SELECT doc_id, i, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split)
    WINDOW w AS (PARTITION BY doc_id ORDER BY i)
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest([i, i + 1, i + 2]) AS covered FROM windows WHERE three IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
    ) GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           len(list_filter(words, lambda w: w IN {_STOP_WORDS})) AS stops,
           len(list_filter(lines, lambda l: regexp_matches(l, '^\s*[-*•]\s'))) AS bullets,
           len(list_filter(lines, lambda l: regexp_matches(l, '(\.\.\.|…)[ \t\r]*$'))) AS ellipses,
           greatest(len(words), 1) AS per_word, greatest(len(lines), 1) AS per_line
    FROM split LEFT JOIN repeats USING (doc_id)
), ratios AS (
    SELECT doc_id, word_chars / per_word AS mean_word_length,
           n_symbols / per_word AS symbols_per_word, stops / per_word AS stop_word_ratio,
           n_repeat_words / per_word AS repeat_word_ratio, n_dup_lines / per_line AS dup_line_ratio,
           bullets / per_line AS bullet_line_ratio, ellipses / per_line AS ellipsis_line_ratio
    FROM counts
), failures AS (
    SELECT doc_id, concat_ws(',',
        CASE WHEN n_words < 50 THEN 'n_words' END,
        CASE WHEN mean_word_length NOT BETWEEN 2 AND 12 THEN 'mean_word_length' END,
        CASE WHEN symbols_per_word > 0.1 THEN 'symbols_per_word' END,
        CASE WHEN stop_word_ratio < 0.03 THEN 'stop_word_ratio' END,
        CASE WHEN repeat_word_ratio > 0.5 THEN 'repeat_word_ratio' END,
        CASE WHEN dup_line_ratio > 0.6 THEN 'dup_line_ratio' END,
        CASE WHEN bullet_line_ratio > 0.9 THEN 'bullet_line_ratio' END,
        CASE WHEN ellipsis_line_ratio > 0.3 THEN 'ellipsis_line_ratio' END) AS failed_rules
    FROM counts JOIN ratios USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       failed_rules = '' AS kept, failed_rules, ratios.* EXCLUDE (doc_id)
FROM counts JOIN ratios USING (doc_id) JOIN failures USING (doc_id)
"""

SIMILARITY_COMPONENTS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_ASCII_LOWER_ARGS}), {_WORD}) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS s
    FROM (
        SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i
        FROM split
    )
    WINDOW w AS (PARTITION BY doc_id ORDER BY i) QUALIFY i <= greatest(n - 3, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (s)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id
FROM reached GROUP BY doc_id
"""

URL_VERDICTS = f"""
WITH parsed AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''), {_ASCII_LOWER_ARGS}) AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), rules(verdict, domain, prefix) AS (VALUES {", ".join(map(str, URL_RULES))})
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""
