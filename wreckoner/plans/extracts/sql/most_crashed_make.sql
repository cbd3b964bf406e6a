SELECT * FROM ({{vehicles_per_make}}) ORDER BY vehicle_count DESC, make NULLS LAST LIMIT 1
