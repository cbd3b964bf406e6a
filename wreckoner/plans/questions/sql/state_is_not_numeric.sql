(try_cast(veh_lic_state_id AS INTEGER) IS NULL
    OR NOT regexp_full_match(veh_lic_state_id, '\s*[+-]?[0-9]+\s*'))
