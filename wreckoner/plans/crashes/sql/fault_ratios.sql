WITH vehicles AS (
    SELECT crash_id, unit_nbr, min(veh_make_id) AS make, min(veh_body_styl_id) AS body_style,
        bool_or(contrib_factr_1_id NOT IN ('NA', 'NONE')
            OR contrib_factr_2_id NOT IN ('NA', 'NONE')) IS TRUE AS at_fault
    FROM units
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
    GROUP BY crash_id, unit_nbr
), taken AS (
    SELECT crash_id FROM vehicles GROUP BY crash_id HAVING count(*) = 2 AND count_if(at_fault) = 1
), people AS (
    SELECT crash_id, unit_nbr, min(prsn_gndr_id) AS gender,
        min(drvr_lic_state_id) AS licence_state, min(drvr_zip) AS zip
    FROM persons
    WHERE prsn_nbr = 1
    GROUP BY crash_id, unit_nbr
), labelled AS (
    SELECT at_fault, unnest(['make', 'body_style', 'gender', 'licence_state', 'zip']) AS dimension,
        unnest([make, body_style, gender, licence_state, zip]) AS label
    FROM vehicles JOIN taken USING (crash_id) LEFT JOIN people USING (crash_id, unit_nbr)
)
SELECT dimension, label, count(*) FILTER (at_fault) AS at_fault_count,
    count(*) FILTER (NOT at_fault) AS blameless_count,
    at_fault_count / nullif(blameless_count, 0) AS fault_ratio
FROM labelled
GROUP BY dimension, label
