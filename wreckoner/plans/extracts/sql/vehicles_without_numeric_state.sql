SELECT crash_id, unit_nbr, veh_lic_state_id FROM units WHERE {{state_is_not_numeric}}
