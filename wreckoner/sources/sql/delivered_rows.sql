-- Every delivered row as a list of its cells.
WITH {{delivered_tables}}
SELECT 'Units' AS source_name, crash_id, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM delivered_units
UNION ALL SELECT 'Primary_Person', crash_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM delivered_persons
UNION ALL SELECT 'Charges', crash_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM delivered_charges
UNION ALL SELECT 'Damages', crash_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM delivered_damages
UNION ALL SELECT 'Endorse', crash_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM delivered_endorsements
UNION ALL SELECT 'Restrict', crash_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM delivered_restrictions
