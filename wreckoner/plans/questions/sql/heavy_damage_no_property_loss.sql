WITH levels AS (
    SELECT crash_id,
        try_cast(regexp_extract(unnest([veh_dmag_scl_1_id, veh_dmag_scl_2_id]),
            '^DAMAGED ([0-9]{1,2})($|[^0-9])', 1) AS INTEGER) AS level
    FROM units
    WHERE crash_id IS NOT NULL AND contains(veh_body_styl_id, 'CAR')
        AND contains(fin_resp_type_id, 'INSURANCE')
        AND NOT contains(fin_resp_type_id, 'NO INSURANCE')
)
SELECT crash_id, max(level) AS max_level
FROM levels
ANTI JOIN (SELECT * FROM damages WHERE NOT contains(damaged_property, 'NONE')) USING (crash_id)
WHERE level > 4
GROUP BY crash_id
