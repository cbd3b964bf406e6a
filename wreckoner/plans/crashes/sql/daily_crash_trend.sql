WITH daily AS (
    SELECT veh_lic_state_id AS state, crash_ts::DATE AS crash_date,
        count(DISTINCT crash_id) AS crash_count
    FROM units
    WHERE crash_id IS NOT NULL AND crash_ts IS NOT NULL AND veh_lic_state_id IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT today.*,
        (sum(past.crash_count) FILTER (today.crash_date - past.crash_date <= 6))::BIGINT
            AS week_count,
        coalesce(sum(past.crash_count) FILTER (past.crash_date < today.crash_date), 0) / 28
            AS baseline
    FROM daily AS today
    JOIN daily AS past ON past.state = today.state
        AND past.crash_date BETWEEN today.crash_date - 28 AND today.crash_date
    GROUP BY ALL
)
SELECT *, crash_count >= 10 AND crash_count > 2 * baseline AS spike FROM compared
