WITH vehicles AS (
    SELECT crash_id, min(veh_body_styl_id) AS style,
        bool_or(death_cnt > 0 OR tot_injry_cnt > 0) AS hurt
    FROM units
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
    GROUP BY crash_id, unit_nbr
    HAVING style IS NOT NULL
), met AS (
    SELECT crash_id, style AS body_style, hurt, other_style,
        of_style - (style = other_style)::INTEGER AS others
    FROM vehicles
    JOIN (SELECT crash_id, style AS other_style, count(*) AS of_style FROM vehicles GROUP BY ALL)
    USING (crash_id)
)
SELECT body_style, other_style, sum(others)::BIGINT AS pair_count,
    coalesce(sum(others) FILTER (hurt), 0)::BIGINT AS hurt_pair_count,
    count(DISTINCT crash_id) AS crash_count
FROM met
WHERE others > 0
GROUP BY ALL
