SELECT veh_color_id AS colour,
    count(DISTINCT (crash_id, unit_nbr)) FILTER (crash_id IS NOT NULL AND unit_nbr IS NOT NULL)
        AS vehicle_count
FROM units
WHERE veh_color_id <> 'NA'
GROUP BY colour
ORDER BY vehicle_count DESC, colour
LIMIT 10
