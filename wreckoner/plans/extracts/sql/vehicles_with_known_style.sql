SELECT crash_id, unit_nbr, veh_body_styl_id
FROM units
WHERE veh_body_styl_id NOT IN {{unknown_body_styles}}
