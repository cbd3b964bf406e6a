WITH headers AS (
    SELECT file_id, [
        CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(
            ',' || string_split_regex(csv_text, '\r?\n')[1], ',("(?:[^"]|"")*"|[^,]*)', 1
        )
    ] AS names
    FROM csv_files
), counted AS (
    SELECT file_id, column_nbr, column_name,
        count(line) - count(texts[column_nbr]) AS null_count,
        count(*) FILTER (texts[column_nbr] IN {{missing_tokens}}) AS token_count,
        count(texts[column_nbr]) AS filled,
        [
            0,
            count(ints[column_nbr]),
            count(longs[column_nbr]),
            count(*) FILTER (
                regexp_full_match(texts[column_nbr], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            ),
            count(times[column_nbr])
        ] AS fitting,
        ['string', 'int', 'bigint', 'double', 'timestamp'] AS types
    FROM (
        SELECT file_id, unnest(names) AS column_name,
            generate_subscripts(names, 1)::INTEGER AS column_nbr
        FROM headers
    )
    LEFT JOIN ({{delivered_lines}}) USING (file_id)
    GROUP BY file_id, column_nbr, column_name
)
SELECT file_id, column_nbr, column_name, null_count, token_count,
    coalesce(types[list_position(fitting, filled)], 'string') AS inferred_type,
    coalesce(types[list_position(fitting, filled - token_count)], 'string') AS type_without_tokens
FROM counted
