SELECT *, row_number() OVER in_order AS crash_nbr, lag(crash_id) OVER in_order AS previous_crash_id,
    (crash_ts::DATE - lag(crash_ts::DATE) OVER in_order)::INTEGER AS gap_days
FROM (
    SELECT vin, crash_id, min(crash_ts) AS crash_ts
    FROM ({{vehicle_sightings}})
    WHERE crash_ts IS NOT NULL
    GROUP BY ALL
)
WINDOW in_order AS (PARTITION BY vin ORDER BY crash_ts, crash_id)
QUALIFY crash_nbr >= 2
