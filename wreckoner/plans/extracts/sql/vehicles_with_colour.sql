SELECT crash_id, unit_nbr, veh_color_id FROM units WHERE veh_color_id <> 'NA'
