SELECT count(*) AS vehicle_count
FROM (SELECT DISTINCT * FROM units)
WHERE contains(veh_body_styl_id, 'MOTORCYCLE')
