SELECT source_name,
    (SELECT count(*) FROM csv_files WHERE csv_files.source_name = sources.source_name)
        AS file_count,
    count(cells) AS row_count,
    count(DISTINCT crash_id) AS crash_count,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_count
FROM ({{source_names}}) AS sources
LEFT JOIN ({{delivered_rows}}) USING (source_name)
GROUP BY sources.source_name
