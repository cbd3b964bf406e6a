SELECT DISTINCT vin, crash_id, crash_ts
FROM units
WHERE regexp_full_match(vin, '[A-Z0-9]{17}') AND crash_id IS NOT NULL
