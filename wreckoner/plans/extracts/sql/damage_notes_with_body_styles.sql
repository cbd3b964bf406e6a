SELECT *
FROM damages
JOIN (SELECT crash_id, veh_body_styl_id, count(*) AS vehicle_rows FROM units GROUP BY ALL)
USING (crash_id)
