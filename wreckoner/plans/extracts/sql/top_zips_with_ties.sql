SELECT * FROM ({{crashes_per_zip}}) QUALIFY rank() OVER (ORDER BY crash_count DESC) <= 25
