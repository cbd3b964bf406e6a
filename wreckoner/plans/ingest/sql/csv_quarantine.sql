WITH checked AS (
    SELECT file_id, line_nbr, source_name, line,
        arg_min(column_name, place) FILTER (
            texts[place] IS NOT NULL AND CASE column_type
                WHEN 'BIGINT' THEN longs[place] IS NULL
                WHEN 'INTEGER' THEN ints[place] IS NULL
                WHEN 'TIMESTAMP' THEN times[place] IS NULL
            END
        ) AS first_bad,
        CASE
            WHEN max(len(texts)) <> max(place) THEN 'field_count'
            WHEN max(texts[1]) IS NULL THEN 'no_crash_id'
            WHEN first_bad IS NOT NULL THEN 'bad_value'
        END AS reason
    FROM ({{delivered_lines}}) JOIN ({{declared_columns}}) USING (source_name)
    GROUP BY file_id, line_nbr, source_name, line
)
SELECT file_id, line_nbr, source_name, reason,
    CASE WHEN reason = 'bad_value' THEN first_bad END AS bad_column, line
FROM checked
WHERE reason IS NOT NULL
