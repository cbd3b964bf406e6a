SELECT drvr_lic_state_id AS state, count(DISTINCT crash_id) AS crash_count
FROM persons
WHERE prsn_gndr_id = 'FEMALE'
GROUP BY state
ORDER BY crash_count DESC, state NULLS LAST
LIMIT 1
