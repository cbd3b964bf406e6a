SELECT veh_lic_state_id AS state,
    count(DISTINCT (crash_id, unit_nbr, citation_nbr)) FILTER (citation_nbr IS NOT NULL)
        AS offence_count
FROM charges JOIN units USING (crash_id, unit_nbr)
WHERE {{state_is_not_numeric}}
GROUP BY state
ORDER BY offence_count DESC, state NULLS LAST
LIMIT 25
