SELECT u.crash_id
FROM (SELECT DISTINCT * FROM ({{units_without_tokens}})) AS u
JOIN (SELECT DISTINCT * FROM damages) AS d ON u.crash_id IS NOT DISTINCT FROM d.crash_id
WHERE contains(damaged_property, 'NONE')
    AND contains(veh_body_styl_id, 'CAR')
    AND contains(fin_resp_type_id, 'INSURANCE')
    AND (veh_dmag_scl_1_id > 'DAMAGED 4' OR veh_dmag_scl_2_id > 'DAMAGED 4')
