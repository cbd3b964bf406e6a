SELECT drvr_lic_state_id AS state, count(DISTINCT crash_id) AS crash_count
FROM persons
WHERE prsn_gndr_id = 'FEMALE' AND drvr_lic_state_id NOT IN {{missing_tokens}}
GROUP BY state
QUALIFY rank() OVER (ORDER BY crash_count DESC) = 1
