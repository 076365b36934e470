-- Each document's measures and the default quality rules that it breaks.
WITH parts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), word_rows AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT row_no, place,
           word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS three
    FROM word_rows
    WINDOW in_order AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, count(DISTINCT place + step) AS covered
    FROM (
        SELECT row_no, place FROM windows WHERE three IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY row_no, three) > 1
    ), range(3) AS steps(step)
    GROUP BY row_no
), stop_words AS (
    SELECT row_no, count(*) AS stops
    FROM word_rows
    WHERE lower(word) IN (SELECT unnest(string_split_regex(
        'the of and to a in is that it was for on are as with be by at this from have
         der die das und zu den von ist mit sich des auf für nicht ein eine im dem
         le la les de et un une du en est que qui dans pour pas sur au
         el los las y del se por con no su para es al', '\s+')))
    GROUP BY row_no
), measures AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           len([w FOR w IN words IF NOT regexp_matches(w, '\p{L}')]) AS n_letterless,
           coalesce(stops, 0) AS n_stop_words,
           len(lines) AS n_lines,
           len([l FOR l IN lines
                IF regexp_matches(l, '^[\x20\x09-\x0D]*[-*•‣◦][\x20\x09-\x0D]')]) AS n_bullets,
           len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[ \t\r]*$')]) AS n_ellipses
    FROM parts LEFT JOIN repeated USING (row_no) LEFT JOIN stop_words USING (row_no)
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 50 THEN 'length' END,
        CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 12 * n_words THEN 'word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'symbols' END,
        CASE WHEN 10 * n_capitals > 3 * word_chars THEN 'capitals' END,
        CASE WHEN 5 * n_letterless > n_words THEN 'words_without_letters' END,
        CASE WHEN 50 * n_stop_words < n_words THEN 'stop_words' END,
        CASE WHEN 2 * n_repeat_words > n_words THEN 'repeated_words' END,
        CASE WHEN 2 * n_dup_lines > n_lines THEN 'repeated_lines' END,
        CASE WHEN 10 * n_bullets > 9 * n_lines THEN 'bullet_lines' END,
        CASE WHEN 10 * n_ellipses > 3 * n_lines THEN 'ellipsis_lines' END
    ) AS failed_rules
    FROM measures
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       failed_rules = '' AS kept, failed_rules
FROM judged
