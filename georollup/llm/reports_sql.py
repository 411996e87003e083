"""DuckDB equivalents of the reports expressible in SQL. They query a ``documents`` view."""

from georollup.llm.boilerplate import MIN_SITES

TEXT_COUNTS_AND_VERDICTS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]'))
            AS lines
    FROM documents),
places AS (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT n, place, word, lead(word) OVER later AS second, lead(word, 2) OVER later AS third
    FROM places WINDOW later AS (PARTITION BY n ORDER BY place)),
repeats AS (
    SELECT n, place FROM windows WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY n, word, second, third) > 1),
covered AS (
    SELECT n, count(DISTINCT place) AS repeated
    FROM (SELECT n, unnest([place, place + 1, place + 2]) AS place FROM repeats) GROUP BY n),
counts AS (
    SELECT *, len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words
    FROM texts LEFT JOIN covered USING (n))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed
    AND word_chars BETWEEN 3 * n_words AND 10 * n_words
    AND 10 * n_symbols <= n_words
    AND 10 * len(list_filter(words, lambda w: regexp_matches(w, '\pL'))) >= 8 * n_words
    AND 2 * len(regexp_extract_all(whole, '\p{Lu}')) <= word_chars
    AND 10 * n_dup_lines <= 3 * len(lines)
    AND 10 * len(list_filter(lines, lambda l: regexp_matches(l, '^[ \t]*[-*•]'))) <= 9 * len(lines)
    AND 10 * len(list_filter(lines, lambda l: regexp_matches(l, '(\.\.\.|…)[ \t\r]*$')))
        <= 3 * len(lines) AS kept
FROM counts"""

TEXTS_WITHOUT_BOILERPLATE = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, *, string_split(text, chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS core
    FROM (SELECT n, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM texts)),
spread AS (
    SELECT core FROM (SELECT DISTINCT core, source FROM lines WHERE core <> '')
    GROUP BY core HAVING count(*) >= {MIN_SITES}),
rests AS (
    SELECT n, string_agg(line, chr(10) ORDER BY place) AS rest, count(*) AS staying
    FROM lines ANTI JOIN spread USING (core) GROUP BY n),
cleaned AS (
    SELECT doc_id, if(text IS NULL, NULL, coalesce(rest, '')) AS rest,
        coalesce(len(parts), 0) AS n_lines, coalesce(staying, 0) AS staying
    FROM texts LEFT JOIN rests USING (n))
SELECT doc_id, rest AS text, length(rest) AS n_chars, n_lines, n_lines - staying AS n_removed_lines
FROM cleaned"""
