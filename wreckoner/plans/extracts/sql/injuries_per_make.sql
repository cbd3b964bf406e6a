SELECT veh_make_id AS make, sum(tot_injry_cnt)::BIGINT AS injury_count
FROM units
WHERE death_cnt > 0
GROUP BY make
