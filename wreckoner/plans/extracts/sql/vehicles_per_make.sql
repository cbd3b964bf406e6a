SELECT veh_make_id AS make,
    count(DISTINCT (crash_id, unit_nbr)) FILTER (crash_id IS NOT NULL AND unit_nbr IS NOT NULL)
        AS vehicle_count
FROM units
GROUP BY make
