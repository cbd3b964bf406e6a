SELECT crash_id, unit_nbr, coalesce(max(death_cnt), 0)::BIGINT AS deaths,
    coalesce(max(tot_injry_cnt), 0)::BIGINT AS injuries
FROM units
WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
GROUP BY ALL
