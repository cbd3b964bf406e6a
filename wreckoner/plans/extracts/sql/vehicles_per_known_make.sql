SELECT veh_make_id, count(DISTINCT (crash_id, unit_nbr)) AS vehicle_count
FROM units
WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL AND veh_make_id NOT IN {{missing_tokens}}
GROUP BY veh_make_id
