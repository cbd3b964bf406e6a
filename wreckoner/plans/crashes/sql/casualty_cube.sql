SELECT grouping(crash_year, make, body_style)::INTEGER AS total_level, crash_year, make, body_style,
    count(DISTINCT crash_id) AS crash_count,
    count(DISTINCT (crash_id, unit_nbr)) AS vehicle_count,
    count(DISTINCT crash_id) FILTER (death_cnt > 0) AS fatal_crash_count
FROM (
    SELECT *, year(crash_ts)::INTEGER AS crash_year, veh_make_id AS make,
        veh_body_styl_id AS body_style
    FROM units
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
)
GROUP BY CUBE (crash_year, make, body_style)
HAVING count(*) > 0
