WITH people AS (
    SELECT crash_id, unit_nbr, bool_or(prsn_injry_sev_id = 'KILLED') AS killed,
        bool_or(prsn_injry_sev_id IN ('MINOR INJURY', 'SERIOUS INJURY')) AS injured
    FROM persons
    WHERE prsn_nbr IS NOT NULL
    GROUP BY crash_id, unit_nbr, prsn_nbr
)
SELECT crash_id, unit_nbr, deaths, injuries, count(*) FILTER (killed) AS killed_persons,
    count(*) FILTER (injured AND NOT killed) AS injured_persons
FROM ({{casualties_per_vehicle}}) LEFT JOIN people USING (crash_id, unit_nbr)
GROUP BY ALL
HAVING killed_persons > deaths OR injured_persons > injuries
