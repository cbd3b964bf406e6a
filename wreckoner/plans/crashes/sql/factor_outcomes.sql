WITH vehicles AS ({{casualties_per_vehicle}}),
factors AS (
    SELECT DISTINCT crash_id, unit_nbr, unnest([contrib_factr_1_id, contrib_factr_2_id]) AS factor
    FROM units
), totals AS (
    SELECT factor, count(*) AS vehicle_count, count(DISTINCT crash_id) AS crash_count,
        sum(deaths)::BIGINT AS deaths, sum(injuries)::BIGINT AS injuries,
        count(*) FILTER (vehicles.deaths > 0) AS fatal
    FROM factors JOIN vehicles USING (crash_id, unit_nbr)
    WHERE factor NOT IN ('NA', 'NONE')
    GROUP BY factor
)
SELECT * EXCLUDE (fatal),
    (fatal / vehicle_count) / (
        nullif((SELECT count(*) FROM vehicles WHERE deaths > 0) - fatal, 0)
        / ((SELECT count(*) FROM vehicles) - vehicle_count)
    ) AS relative_risk
FROM totals
