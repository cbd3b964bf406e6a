SELECT prsn_gndr_id AS gender, drvr_lic_state_id AS state, count(DISTINCT crash_id) AS crash_count,
    rank() OVER (PARTITION BY gender ORDER BY crash_count DESC) AS state_rank
FROM persons
WHERE crash_id IS NOT NULL
GROUP BY gender, state
