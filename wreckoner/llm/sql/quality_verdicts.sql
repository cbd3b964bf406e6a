WITH split AS (
    SELECT row_number() OVER () AS nth, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (
    SELECT nth, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
windows AS (
    SELECT nth, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM placed
    WINDOW ahead AS (PARTITION BY nth ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
),
repeated AS (
    SELECT nth, count(DISTINCT place + step) AS words_covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY nth, phrase) > 1),
        range(8) AS steps(step)
    GROUP BY nth
),
measured AS (
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(words_covered, 0) AS n_repeat_words,
        len(regexp_extract_all(body, '[\p{L}\p{M}]')) AS n_letters,
        (n_words < 20)::BIGINT
            + 2 * (100 * n_repeat_words > 30 * n_words)::BIGINT
            + 4 * (100 * n_symbols > 15 * n_words)::BIGINT
            + 8 * (n_dup_lines > 2 AND 100 * n_dup_lines > 50 * len(lines))::BIGINT
            + 16 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::BIGINT
            + 32 * (100 * n_letters < 60 * word_chars)::BIGINT
            + 64 * (100 * len(regexp_extract_all(body, '\p{Lu}')) > 40 * n_letters)::BIGINT
            AS failure_bits
    FROM split LEFT JOIN repeated USING (nth)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failure_bits & 3 != 0 AS base_failed, failure_bits = 0 AS kept, failure_bits
FROM measured
