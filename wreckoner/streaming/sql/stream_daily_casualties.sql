WITH vehicles AS (
    SELECT crash_ts::DATE AS crash_date, coalesce(max(death_cnt), 0) AS dead,
        coalesce(max(tot_injry_cnt), 0) AS injured, min(filed_ts)::DATE AS filed_date
    FROM units
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL AND crash_ts IS NOT NULL
    GROUP BY crash_date, crash_id, unit_nbr
)
SELECT crash_date, count(*) AS vehicle_count, sum(dead)::BIGINT AS deaths,
    sum(injured)::BIGINT AS injuries, count(*) FILTER (filed_date - crash_date > 30) AS late_count
FROM vehicles
GROUP BY crash_date
