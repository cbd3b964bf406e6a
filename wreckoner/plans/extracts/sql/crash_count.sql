SELECT count(DISTINCT crash_id) AS crash_count FROM units
