SELECT *, row_number() OVER in_order AS crash_position,
    rank() OVER (ORDER BY deaths DESC, injuries DESC) AS severity_rank,
    (sum(deaths + injuries) OVER in_order)::BIGINT AS running_casualties
FROM (
    SELECT crash_id, sum(deaths)::BIGINT AS deaths, sum(injuries)::BIGINT AS injuries
    FROM ({{casualties_per_vehicle}})
    GROUP BY crash_id
)
WINDOW in_order AS (ORDER BY deaths DESC, injuries DESC, crash_id)
