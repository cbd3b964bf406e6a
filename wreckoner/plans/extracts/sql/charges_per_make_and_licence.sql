SELECT veh_make_id, drvr_lic_type_id, count(*) AS row_count FROM ({{charge_details}}) GROUP BY ALL
