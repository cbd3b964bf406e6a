WITH counts AS (
    SELECT veh_body_styl_id AS body_style, prsn_ethnicity_id AS ethnicity,
        count(DISTINCT (crash_id, unit_nbr, prsn_nbr)) AS person_count
    FROM units JOIN persons USING (crash_id, unit_nbr)
    WHERE prsn_nbr IS NOT NULL AND prsn_ethnicity_id NOT IN ('NA', 'UNKNOWN')
        AND veh_body_styl_id NOT IN {{unknown_body_styles}}
    GROUP BY ALL
)
SELECT *,
    person_count / sum(person_count) OVER (PARTITION BY body_style) AS style_share,
    style_share / (sum(person_count) OVER (PARTITION BY ethnicity) / sum(person_count) OVER ())
        AS lift,
    rank() OVER (PARTITION BY body_style ORDER BY person_count DESC) AS ethnicity_rank
FROM counts
