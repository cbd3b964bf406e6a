SELECT * FROM persons WHERE prsn_gndr_id = 'FEMALE'
