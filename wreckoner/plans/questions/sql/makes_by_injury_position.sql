SELECT *, row_number() OVER (ORDER BY injury_count DESC, make) AS injury_rank
FROM (
    SELECT veh_make_id AS make, coalesce(sum(tot_injry_cnt), 0)::BIGINT AS injury_count
    FROM units
    WHERE death_cnt > 0 AND veh_make_id NOT IN {{missing_tokens}}
    GROUP BY make
)
QUALIFY injury_rank BETWEEN 5 AND 15
