-- Each data line of the delivered files, with its fields read as every type.
WITH lines AS (
    SELECT file_id, source_name, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_nbr
    FROM (SELECT *, string_split_regex(csv_text, '\r?\n') AS parts FROM csv_files)
), fields AS (
    SELECT *, [
        nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS texts
    FROM lines
    WHERE line_nbr > 1 AND trim(line, ' ') <> ''
)
SELECT *,
    [CASE WHEN regexp_full_match(f, '[+-]?[0-9]+') THEN try_cast(f AS BIGINT) END FOR f IN texts]
        AS longs,
    [CASE WHEN regexp_full_match(f, '[+-]?[0-9]+') THEN try_cast(f AS INTEGER) END FOR f IN texts]
        AS ints,
    [CASE WHEN regexp_full_match(f, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND f NOT LIKE '0000%'
          THEN try_strptime(f, '%Y-%m-%d %H:%M:%S') END FOR f IN texts] AS times
FROM fields
