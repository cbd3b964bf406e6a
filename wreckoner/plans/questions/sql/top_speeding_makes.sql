SELECT veh_make_id AS make, count(DISTINCT (crash_id, unit_nbr)) AS vehicle_count
FROM ({{licensed_speeding_charges}}) JOIN units USING (crash_id, unit_nbr)
WHERE veh_lic_state_id IN (SELECT state FROM ({{top_offence_states}}))
    AND veh_color_id IN (SELECT colour FROM ({{top_vehicle_colours}}))
GROUP BY make
ORDER BY vehicle_count DESC, make NULLS LAST
LIMIT 5
