WITH counts (table_name, grain, total_rows, distinct_rows) AS (
    SELECT 'units', 'row', count(*), count(DISTINCT units) FROM units
    UNION ALL SELECT 'persons', 'row', count(*), count(DISTINCT persons) FROM persons
    UNION ALL SELECT 'charges', 'row', count(*), count(DISTINCT charges) FROM charges
    UNION ALL SELECT 'damages', 'row', count(*), count(DISTINCT damages) FROM damages
    UNION ALL SELECT 'endorsements', 'row', count(*), count(DISTINCT endorsements) FROM endorsements
    UNION ALL SELECT 'restrictions', 'row', count(*), count(DISTINCT restrictions) FROM restrictions
    UNION ALL SELECT 'damages', 'crash', count(*), count(DISTINCT [crash_id]) FROM damages
    UNION ALL SELECT 'units', 'unit', count(*), count(DISTINCT (crash_id, unit_nbr)) FROM units
    UNION ALL SELECT 'persons', 'unit', count(*), count(DISTINCT (crash_id, unit_nbr)) FROM persons
    UNION ALL SELECT 'charges', 'unit', count(*), count(DISTINCT (crash_id, unit_nbr)) FROM charges
    UNION ALL
    SELECT 'endorsements', 'unit', count(*), count(DISTINCT (crash_id, unit_nbr)) FROM endorsements
    UNION ALL
    SELECT 'restrictions', 'unit', count(*), count(DISTINCT (crash_id, unit_nbr)) FROM restrictions
    UNION ALL
    SELECT 'persons', 'person', count(*), count(DISTINCT (crash_id, unit_nbr, prsn_nbr))
    FROM persons
    UNION ALL
    SELECT 'charges', 'person', count(*), count(DISTINCT (crash_id, unit_nbr, prsn_nbr))
    FROM charges
    UNION ALL
    SELECT 'units', 'unit_damage_areas', count(*),
        count(DISTINCT (crash_id, unit_nbr, veh_dmag_area_1_id, veh_dmag_area_2_id))
    FROM units
)
SELECT *, total_rows - distinct_rows AS surplus_rows FROM counts
