SELECT prsn_gndr_id AS gender,
    count(DISTINCT crash_id) AS crash_count,
    count(DISTINCT crash_id) FILTER (prsn_injry_sev_id = 'KILLED') AS fatal_crash_count,
    count(DISTINCT (crash_id, unit_nbr, prsn_nbr)) FILTER (
        prsn_injry_sev_id = 'KILLED'
        AND crash_id IS NOT NULL AND unit_nbr IS NOT NULL AND prsn_nbr IS NOT NULL
    ) AS killed_count
FROM persons
GROUP BY gender
