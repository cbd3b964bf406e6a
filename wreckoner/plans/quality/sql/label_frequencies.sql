WITH counts AS (
    SELECT table_name, column_name, cell AS label, count(*) AS row_count,
        count(DISTINCT crash) AS crash_count
    FROM ({{table_cells}})
    WHERE ends_with(column_name, '_id') AND column_name <> 'crash_id'
    GROUP BY ALL
)
SELECT *,
    row_count / sum(row_count) OVER (PARTITION BY table_name, column_name) AS row_share,
    row_number() OVER (
        PARTITION BY table_name, column_name ORDER BY row_count DESC, label NULLS LAST
    ) AS label_position
FROM counts
