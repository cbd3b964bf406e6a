SELECT crash_id, unit_nbr, veh_make_id, death_cnt, tot_injry_cnt FROM units WHERE death_cnt > 0
