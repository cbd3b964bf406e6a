SELECT crash_id, unit_nbr,
    list_sort(ARRAY(
        SELECT DISTINCT drvr_lic_endors_id FROM endorsements AS e
        WHERE e.crash_id = v.crash_id AND e.unit_nbr = v.unit_nbr
            AND drvr_lic_endors_id NOT IN ('NA', 'NONE', 'UNKNOWN')
    )) AS endorsement_list,
    list_sort(ARRAY(
        SELECT DISTINCT drvr_lic_restric_id FROM restrictions AS r
        WHERE r.crash_id = v.crash_id AND r.unit_nbr = v.unit_nbr
            AND drvr_lic_restric_id NOT IN ('NA', 'NONE', 'UNKNOWN')
    )) AS restriction_list
FROM (SELECT DISTINCT crash_id, unit_nbr FROM units) AS v
WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
