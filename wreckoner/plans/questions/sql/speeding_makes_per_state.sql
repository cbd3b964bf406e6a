WITH vehicles AS (
    SELECT DISTINCT crash_id, unit_nbr, veh_lic_state_id AS state, veh_make_id AS make,
        EXISTS (
            SELECT 1 FROM ({{licensed_speeding_charges}}) AS s
            WHERE s.crash_id = units.crash_id AND s.unit_nbr = units.unit_nbr
        ) AS speeding
    FROM units
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
        AND veh_lic_state_id <> 'NA' AND veh_make_id <> 'NA'
), counts AS (
    SELECT state, make, count(*) AS vehicle_count, count(*) FILTER (speeding) AS speeding_count
    FROM vehicles
    GROUP BY ALL
)
SELECT *, speeding_count / vehicle_count AS speeding_share,
    row_number() OVER (PARTITION BY state ORDER BY speeding_count DESC, make) AS make_position
FROM counts
WHERE speeding_count > 0
QUALIFY make_position <= 5
