WITH vehicles AS (
    SELECT veh_make_id AS make, coalesce(max(death_cnt), 0)::BIGINT AS dead,
        coalesce(max(tot_injry_cnt), 0)::BIGINT AS injured
    FROM units
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL AND veh_make_id NOT IN ('NA', 'UNKNOWN')
    GROUP BY crash_id, unit_nbr, make
)
SELECT make, sum(dead)::BIGINT AS deaths, sum(injured)::BIGINT AS injuries,
    sum(dead + injured)::BIGINT AS casualties,
    rank() OVER (ORDER BY sum(dead + injured) DESC) AS casualty_rank
FROM vehicles
GROUP BY make
QUALIFY casualty_rank BETWEEN 5 AND 15
