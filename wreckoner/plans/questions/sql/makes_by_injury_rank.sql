SELECT veh_make_id AS make, sum(tot_injry_cnt)::BIGINT AS injury_count,
    rank() OVER (ORDER BY sum(tot_injry_cnt) DESC NULLS LAST) AS injury_rank
FROM units
WHERE death_cnt > 0
GROUP BY make
QUALIFY injury_rank BETWEEN 5 AND 15
