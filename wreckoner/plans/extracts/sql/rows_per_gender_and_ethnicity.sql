SELECT prsn_gndr_id, prsn_ethnicity_id, count(*) AS row_count FROM persons GROUP BY ALL
