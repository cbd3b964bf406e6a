-- The place, name and type of each column of each input, taken from the stored tables.
WITH described AS (
    SELECT 'Units' AS source_name, row_number() OVER () AS place, * FROM (DESCRIBE units)
    UNION ALL SELECT 'Primary_Person', row_number() OVER (), * FROM (DESCRIBE persons)
    UNION ALL SELECT 'Charges', row_number() OVER (), * FROM (DESCRIBE charges)
    UNION ALL SELECT 'Damages', row_number() OVER (), * FROM (DESCRIBE damages)
    UNION ALL SELECT 'Endorse', row_number() OVER (), * FROM (DESCRIBE endorsements)
    UNION ALL SELECT 'Restrict', row_number() OVER (), * FROM (DESCRIBE restrictions)
)
SELECT source_name, place, column_name, column_type FROM described
