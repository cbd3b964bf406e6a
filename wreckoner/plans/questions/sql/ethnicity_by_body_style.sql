SELECT veh_body_styl_id AS body_style, prsn_ethnicity_id AS ethnicity, count(*) AS person_count
FROM (SELECT DISTINCT crash_id, unit_nbr, veh_body_styl_id FROM units)
JOIN persons USING (crash_id, unit_nbr)
WHERE veh_body_styl_id NOT IN {{unknown_body_styles}}
    AND prsn_ethnicity_id NOT IN ('NA', 'UNKNOWN')
GROUP BY body_style, ethnicity
QUALIFY row_number() OVER (PARTITION BY body_style ORDER BY person_count DESC, ethnicity) = 1
