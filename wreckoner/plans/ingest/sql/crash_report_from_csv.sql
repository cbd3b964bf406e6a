WITH {{delivered_tables}},
units AS (FROM delivered_units),
persons AS (FROM delivered_persons),
charges AS (FROM delivered_charges),
damages AS (FROM delivered_damages)
SELECT * FROM ({{crash_report}})
