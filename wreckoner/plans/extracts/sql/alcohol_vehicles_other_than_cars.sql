SELECT crash_id, unit_nbr, veh_body_styl_id, contrib_factr_1_id, contrib_factr_2_id
FROM units
WHERE {{alcohol_is_factor}} AND NOT contains(veh_body_styl_id, 'CAR')
