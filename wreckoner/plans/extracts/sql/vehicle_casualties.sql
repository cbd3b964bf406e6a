SELECT crash_id, unit_nbr, death_cnt AS deaths, tot_injry_cnt AS injuries,
    coalesce(death_cnt, 0)::BIGINT + coalesce(tot_injry_cnt, 0) AS casualties
FROM units
