SELECT crash_id, unit_nbr, veh_make_id, veh_mod_year
FROM units
WHERE veh_mod_year BETWEEN 2005 AND 2015
