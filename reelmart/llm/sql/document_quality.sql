WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^ \t-\r]+') AS words,
           list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^ \t-\r]')) AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER eight AS passage
    FROM numbered
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1), range(8) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[ \t-\r]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM parts
LEFT JOIN repeats USING (doc_id)
