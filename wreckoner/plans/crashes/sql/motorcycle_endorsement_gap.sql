WITH motorcycles AS (
    SELECT bool_or(death_cnt > 0) AS fatal, count(charges.crash_id) > 0 AS charged,
        CASE
            WHEN bool_or(contains(drvr_lic_endors_id, 'MOTORCYCLE')) THEN 'endorsed'
            WHEN bool_or(drvr_lic_endors_id NOT IN ('NA', 'UNKNOWN')) THEN 'not_endorsed'
            ELSE 'unknown'
        END AS status
    FROM units
    LEFT JOIN endorsements USING (crash_id, unit_nbr)
    LEFT JOIN charges USING (crash_id, unit_nbr)
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
    GROUP BY crash_id, unit_nbr
    HAVING bool_or(contains(veh_body_styl_id, 'MOTORCYCLE'))
)
SELECT status, count(*) AS vehicle_count, count(*) FILTER (fatal) AS fatal_count,
    count(*) FILTER (charged) AS charged_count, fatal_count / vehicle_count AS fatal_share
FROM motorcycles
GROUP BY status
