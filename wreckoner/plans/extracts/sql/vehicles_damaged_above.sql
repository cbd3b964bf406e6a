SELECT crash_id, unit_nbr, veh_dmag_scl_1_id
FROM units
WHERE veh_dmag_scl_1_id > 'DAMAGED 4' AND veh_dmag_scl_1_id NOT IN ('NA', 'INVALID VALUE')
