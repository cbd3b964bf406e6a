WITH people AS (
    SELECT min(prsn_age) FILTER (prsn_age BETWEEN 0 AND 119) // 10 * 10 AS age_from,
        bool_or(prsn_injry_sev_id = 'KILLED') IS TRUE AS killed,
        bool_or(prsn_injry_sev_id = 'SERIOUS INJURY') IS TRUE AS serious,
        bool_or({{alcohol_is_factor}}) IS TRUE AS alcohol
    FROM persons LEFT JOIN units USING (crash_id, unit_nbr)
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL AND prsn_nbr IS NOT NULL
    GROUP BY crash_id, unit_nbr, prsn_nbr
)
SELECT age_from, count(*) AS person_count, count(*) FILTER (killed) AS killed_count,
    count(*) FILTER (serious AND NOT killed) AS serious_count,
    (killed_count + serious_count) / person_count AS killed_or_serious_share,
    avg(alcohol::INTEGER) AS alcohol_share
FROM people
GROUP BY age_from
