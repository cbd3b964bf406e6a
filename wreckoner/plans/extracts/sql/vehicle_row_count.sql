SELECT count(*) AS row_count, count(crash_id) AS with_crash_id FROM units
