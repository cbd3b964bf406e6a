WITH RECURSIVE sightings AS (SELECT DISTINCT vin, crash_id FROM ({{vehicle_sightings}})),
links AS (
    SELECT DISTINCT a.crash_id, b.crash_id AS neighbour
    FROM sightings AS a JOIN sightings AS b USING (vin)
    WHERE a.crash_id <> b.crash_id
), reached AS (
    SELECT DISTINCT crash_id, crash_id AS origin FROM units WHERE crash_id IS NOT NULL
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (crash_id) WHERE origin < neighbour
), grouped AS (
    SELECT crash_id, min(origin) AS group_id FROM reached GROUP BY crash_id
), shared AS (
    SELECT group_id, vin FROM grouped JOIN sightings USING (crash_id)
    GROUP BY ALL HAVING count(*) > 1
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS crash_count,
    (SELECT count(*) FROM shared WHERE shared.group_id = grouped.group_id) AS shared_vehicles
FROM grouped
