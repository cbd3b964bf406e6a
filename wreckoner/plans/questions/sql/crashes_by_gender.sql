SELECT count(DISTINCT crash_id) AS crash_count FROM persons WHERE prsn_gndr_id = 'MALE'
