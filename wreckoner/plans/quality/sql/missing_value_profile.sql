SELECT table_name, column_name,
    count(cells.column_name) AS row_count,
    count(cells.column_name) - count(cell) AS null_count,
    count(*) FILTER (cell IN {{missing_tokens}}) AS token_count,
    count(*) FILTER (
        cell IN ('UNKNOWN', 'NOT REPORTED', 'INVALID VALUE', 'OTHER  (EXPLAIN IN NARRATIVE)')
    ) AS stand_in_count,
    count(DISTINCT cell) AS distinct_count
FROM information_schema.columns
LEFT JOIN ({{table_cells}}) AS cells USING (table_name, column_name)
WHERE table_name IN ('units', 'persons', 'charges', 'damages', 'endorsements', 'restrictions')
GROUP BY 1, 2
