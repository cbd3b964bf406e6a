-- Common table expressions: the delivered rows of each of the six tables.
delivered AS ({{delivered_lines}}),
delivered_units AS (
    SELECT longs[1] AS crash_id, ints[2] AS unit_nbr, texts[3] AS veh_body_styl_id,
        texts[4] AS veh_make_id, texts[5] AS veh_color_id, texts[6] AS veh_lic_state_id,
        ints[7] AS death_cnt, ints[8] AS tot_injry_cnt, texts[9] AS contrib_factr_1_id,
        texts[10] AS contrib_factr_2_id, texts[11] AS veh_dmag_area_1_id,
        texts[12] AS veh_dmag_scl_1_id, texts[13] AS veh_dmag_area_2_id,
        texts[14] AS veh_dmag_scl_2_id, texts[15] AS fin_resp_type_id, texts[16] AS vin,
        ints[17] AS veh_mod_year, times[18] AS crash_ts, times[19] AS filed_ts
    FROM delivered WHERE source_name = 'Units'
), delivered_persons AS (
    SELECT longs[1] AS crash_id, ints[2] AS unit_nbr, ints[3] AS prsn_nbr, texts[4] AS prsn_gndr_id,
        texts[5] AS prsn_ethnicity_id, texts[6] AS drvr_lic_state_id, texts[7] AS drvr_lic_type_id,
        texts[8] AS drvr_zip, ints[9] AS prsn_age, texts[10] AS prsn_injry_sev_id
    FROM delivered WHERE source_name = 'Primary_Person'
), delivered_charges AS (
    SELECT longs[1] AS crash_id, ints[2] AS unit_nbr, ints[3] AS prsn_nbr, texts[4] AS charge,
        texts[5] AS citation_nbr
    FROM delivered WHERE source_name = 'Charges'
), delivered_damages AS (
    SELECT longs[1] AS crash_id, texts[2] AS damaged_property
    FROM delivered WHERE source_name = 'Damages'
), delivered_endorsements AS (
    SELECT longs[1] AS crash_id, ints[2] AS unit_nbr, texts[3] AS drvr_lic_endors_id
    FROM delivered WHERE source_name = 'Endorse'
), delivered_restrictions AS (
    SELECT longs[1] AS crash_id, ints[2] AS unit_nbr, texts[3] AS drvr_lic_restric_id
    FROM delivered WHERE source_name = 'Restrict'
)
