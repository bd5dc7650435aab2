WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), stop_words AS (
    SELECT unnest([word, upper(word[1]) || word[2:]]) AS word
    FROM unnest(string_split(
        'the be to of and that have with a in is it for as was on by this are from '
        || 'le la les de des du et un une en que est dans pour pas sur avec au '
        || 'der die das und den von zu mit nicht ist ein eine auf für sich dem '
        || 'el los las y del se por con para su no es al', ' ')) AS listed(word)
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT *, word || ' ' || lead(word) OVER onwards || ' ' || lead(word, 2) OVER onwards AS phrase
    FROM placed WINDOW onwards AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT *, count(phrase) OVER (PARTITION BY doc_id, phrase) > 1 AS starts_repeat FROM windows
), covered AS (
    SELECT doc_id, word, bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS in_repeat
    FROM repeats
), by_word AS (
    SELECT doc_id, count(*) FILTER (in_repeat) AS repeated, count(*) FILTER (word IN (FROM stop_words)) AS stops
    FROM covered GROUP BY doc_id
), counts AS (
    SELECT doc_id, lines, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words, coalesce(stops, 0) AS n_stop_words
    FROM parts LEFT JOIN by_word USING (doc_id)
), judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 50, 'length', NULL),
        if(2 * n_repeat_words > n_words, 'repeated_phrases', NULL),
        if(word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 'word_length', NULL),
        if(10 * n_symbols > n_words, 'symbols', NULL),
        if(50 * n_stop_words < n_words, 'stop_words', NULL),
        if(2 * n_dup_lines > len(lines), 'repeated_lines', NULL),
        if(10 * len(list_filter(lines, lambda line: regexp_matches(line, '^ *[-*•]'))) > 9 * len(lines),
           'bullet_lines', NULL),
        if(10 * len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…) *$'))) > 3 * len(lines),
           'ellipsis_lines', NULL)) AS broken_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, broken_rules = '' AS kept, broken_rules
FROM judged
