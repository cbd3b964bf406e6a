WITH sightings AS ({{vehicle_sightings}})
SELECT a.crash_id, b.crash_id AS other_crash_id, count(DISTINCT vin) AS shared_vehicles,
    min(abs(epoch_us(a.crash_ts) - epoch_us(b.crash_ts))) // 1000000 AS gap_seconds
FROM sightings AS a JOIN sightings AS b USING (vin)
WHERE a.crash_id < b.crash_id
    AND b.crash_ts BETWEEN a.crash_ts - INTERVAL 30 MINUTE AND a.crash_ts + INTERVAL 30 MINUTE
GROUP BY ALL
