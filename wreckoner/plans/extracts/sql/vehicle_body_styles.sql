SELECT DISTINCT crash_id, unit_nbr, veh_body_styl_id FROM units
