SELECT 1 AS analysis, NULL::VARCHAR AS item, NULL::VARCHAR AS detail, crash_count AS measure
FROM ({{crashes_by_gender}})
UNION ALL
SELECT 2, NULL, NULL, count(crash_id)
FROM (SELECT DISTINCT * FROM ({{units_without_tokens}}))
WHERE contains(veh_body_styl_id, 'MOTORCYCLE')
UNION ALL
SELECT 3, state, NULL, crash_count FROM ({{top_state_by_gender_ties}})
UNION ALL
SELECT 4, make, NULL, injury_count FROM ({{makes_by_injury_position}})
UNION ALL
SELECT 5, body_style, ethnicity, person_count FROM ({{ethnicity_by_body_style_all}})
UNION ALL
SELECT 6, zip, NULL, crash_count FROM ({{top_alcohol_zips_ties}})
UNION ALL
SELECT 7, crash_id::VARCHAR, NULL, count(*)
FROM ({{insured_no_property_damage_rows}})
GROUP BY crash_id
UNION ALL
SELECT 8, make, NULL, vehicle_count FROM ({{top_speeding_makes_ties}})
