(contains(contrib_factr_1_id, 'ALCOHOL') OR contains(contrib_factr_2_id, 'ALCOHOL'))
