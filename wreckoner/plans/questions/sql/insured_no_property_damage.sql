SELECT count(DISTINCT crash_id) AS crash_count
FROM units
WHERE crash_id IN (SELECT crash_id FROM damages WHERE contains(damaged_property, 'NONE'))
    AND contains(veh_body_styl_id, 'CAR')
    AND contains(fin_resp_type_id, 'INSURANCE')
    AND (veh_dmag_scl_1_id > 'DAMAGED 4' AND veh_dmag_scl_1_id NOT IN ('NA', 'INVALID VALUE')
        OR veh_dmag_scl_2_id > 'DAMAGED 4' AND veh_dmag_scl_2_id NOT IN ('NA', 'INVALID VALUE'))
