SELECT source_name, upper(column_name) AS column_name,
    CASE count(texts[place])
        WHEN 0 THEN 'string'
        WHEN count(ints[place]) THEN 'int'
        WHEN count(longs[place]) THEN 'bigint'
        WHEN count(*) FILTER (
            regexp_full_match(texts[place], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        ) THEN 'double'
        WHEN count(times[place]) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(line) - count(texts[place]) AS null_count
FROM ({{declared_columns}})
LEFT JOIN ({{delivered_lines}}) USING (source_name)
WHERE source_name IN (SELECT source_name FROM csv_files)
GROUP BY 1, 2
