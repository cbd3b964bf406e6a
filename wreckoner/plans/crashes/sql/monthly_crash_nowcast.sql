WITH filed AS (
    SELECT date_trunc('month', min(crash_ts))::DATE AS crash_month,
        date_trunc('month', greatest(min(crash_ts), min(filed_ts)))::DATE AS filed_month
    FROM units
    WHERE crash_id IS NOT NULL AND crash_ts IS NOT NULL AND filed_ts IS NOT NULL
    GROUP BY crash_id
), reached AS (
    SELECT coalesce(max(filed_month) FILTER (is_credible), min(filed_month)) AS present
    FROM (
        SELECT filed_month, count(*) OVER (ORDER BY filed_month DESC)
            > greatest(1, 0.0005 * count(*) OVER ()) AS is_credible
        FROM filed
    )
), crashes AS (
    SELECT crash_month, greatest(date_diff('month', crash_month, present), 0) AS age,
        least(date_diff('month', crash_month, filed_month), age) AS delay
    FROM filed, reached
), steps AS (
    SELECT step, count(*) FILTER (delay < step) / count(*) AS share_filed_before
    FROM (SELECT delay, unnest(generate_series(delay, age)) AS step FROM crashes)
    GROUP BY step
), months AS (
    SELECT crash_month, count(*) AS recorded_count,
        (
            SELECT coalesce(product(share_filed_before ORDER BY step DESC), 1)
            FROM steps WHERE step > age
        ) AS completeness
    FROM crashes
    GROUP BY crash_month, age
)
SELECT *, recorded_count / nullif(completeness, 0) AS expected_count FROM months
