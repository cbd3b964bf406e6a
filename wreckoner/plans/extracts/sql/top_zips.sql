SELECT * FROM ({{crashes_per_zip}}) ORDER BY crash_count DESC, zip LIMIT 25
