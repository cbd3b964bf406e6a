WITH crashes AS (
    SELECT min(crash_ts) AS happened, bool_or({{alcohol_is_factor}}) IS TRUE AS alcohol,
        bool_or(death_cnt > 0) IS TRUE AS fatal
    FROM units
    WHERE crash_id IS NOT NULL
    GROUP BY crash_id
)
SELECT isodow(happened)::INTEGER AS weekday, hour(happened)::INTEGER AS crash_hour,
    count(*) AS crash_count, avg(alcohol::INTEGER) AS alcohol_share,
    avg(fatal::INTEGER) AS fatal_share
FROM crashes
WHERE happened IS NOT NULL
GROUP BY ALL
