SELECT crash_id, unit_nbr, prsn_nbr, prsn_ethnicity_id AS ethnicity, veh_body_styl_id AS body_style
FROM persons
JOIN (SELECT DISTINCT crash_id, unit_nbr, veh_body_styl_id FROM units) USING (crash_id, unit_nbr)
WHERE prsn_ethnicity_id IS NOT NULL AND veh_body_styl_id IS NOT NULL
