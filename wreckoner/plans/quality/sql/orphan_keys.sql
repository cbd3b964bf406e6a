WITH orphans (child_table, parent_table, crash_id, unit_nbr, prsn_nbr) AS (
    SELECT 'charges', 'persons', crash_id, unit_nbr, prsn_nbr
    FROM charges ANTI JOIN persons USING (crash_id, unit_nbr, prsn_nbr)
    UNION ALL
    SELECT 'persons', 'units', crash_id, unit_nbr, NULL
    FROM persons ANTI JOIN units USING (crash_id, unit_nbr)
    UNION ALL
    SELECT 'charges', 'units', crash_id, unit_nbr, NULL
    FROM charges ANTI JOIN units USING (crash_id, unit_nbr)
    UNION ALL
    SELECT 'endorsements', 'units', crash_id, unit_nbr, NULL
    FROM endorsements ANTI JOIN units USING (crash_id, unit_nbr)
    UNION ALL
    SELECT 'restrictions', 'units', crash_id, unit_nbr, NULL
    FROM restrictions ANTI JOIN units USING (crash_id, unit_nbr)
    UNION ALL
    SELECT 'damages', 'units', crash_id, NULL, NULL FROM damages ANTI JOIN units USING (crash_id)
)
SELECT *, count(*) AS row_count FROM orphans GROUP BY ALL
