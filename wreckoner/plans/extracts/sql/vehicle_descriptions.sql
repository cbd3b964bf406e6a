SELECT crash_id, unit_nbr, veh_body_styl_id, veh_make_id, veh_color_id FROM units
