WITH stored AS (
    SELECT 'Units' AS source_name, crash_id, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM units
    UNION ALL SELECT 'Primary_Person', crash_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM persons
    UNION ALL SELECT 'Charges', crash_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM charges
    UNION ALL SELECT 'Damages', crash_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM damages
    UNION ALL SELECT 'Endorse', crash_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM endorsements
    UNION ALL SELECT 'Restrict', crash_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM restrictions
), incoming AS ({{delivered_rows}}),
everything AS (
    SELECT *, 'stored' AS origin FROM stored
    UNION ALL SELECT *, 'delivered' FROM incoming
    UNION ALL SELECT *, 'added' FROM (FROM incoming EXCEPT FROM stored)
)
SELECT source_name,
    count(*) FILTER (origin = 'stored') AS stored_rows,
    count(*) FILTER (origin = 'delivered') AS delivered_rows,
    count(*) FILTER (origin = 'added') AS added_rows,
    count(DISTINCT crash_id) FILTER (origin <> 'delivered') AS crash_count
FROM ({{source_names}}) LEFT JOIN everything USING (source_name)
GROUP BY source_name
