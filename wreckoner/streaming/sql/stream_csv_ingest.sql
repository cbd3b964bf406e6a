SELECT file_id, longs[1] AS crash_id, ints[2] AS unit_nbr, ints[3] AS prsn_nbr, texts[4] AS charge,
    texts[5] AS citation_nbr
FROM ({{delivered_lines}})
WHERE source_name = 'Charges'
