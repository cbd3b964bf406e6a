SELECT 'crashes_by_gender' AS analysis, NULL::VARCHAR AS item, NULL::VARCHAR AS detail,
    crash_count AS measure
FROM ({{crashes_by_gender}})
UNION ALL
SELECT 'vehicles_by_body_style', NULL, NULL, vehicle_count FROM ({{vehicles_by_body_style}})
UNION ALL
SELECT 'top_state_by_gender', state, NULL, crash_count FROM ({{top_state_by_gender}})
UNION ALL
SELECT 'makes_by_injury_rank', make, NULL, injury_count FROM ({{makes_by_injury_rank}})
UNION ALL
SELECT 'ethnicity_by_body_style', body_style, ethnicity, person_count
FROM ({{ethnicity_by_body_style}})
UNION ALL
SELECT 'top_alcohol_zips', zip, NULL, crash_count FROM ({{top_alcohol_zips}})
UNION ALL
SELECT 'insured_no_property_damage', NULL, NULL, crash_count FROM ({{insured_no_property_damage}})
UNION ALL
SELECT 'top_speeding_makes', make, NULL, vehicle_count FROM ({{top_speeding_makes}})
