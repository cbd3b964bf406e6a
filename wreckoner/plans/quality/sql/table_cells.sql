-- Every cell of the six tables as text, with its row's crash.
FROM (SELECT 'units' AS table_name, crash_id AS crash, COLUMNS(*)::VARCHAR FROM units)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, crash))))
UNION ALL
FROM (SELECT 'persons' AS table_name, crash_id AS crash, COLUMNS(*)::VARCHAR FROM persons)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, crash))))
UNION ALL
FROM (SELECT 'charges' AS table_name, crash_id AS crash, COLUMNS(*)::VARCHAR FROM charges)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, crash))))
UNION ALL
FROM (SELECT 'damages' AS table_name, crash_id AS crash, COLUMNS(*)::VARCHAR FROM damages)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, crash))))
UNION ALL
FROM (SELECT 'endorsements' AS table_name, crash_id AS crash, COLUMNS(*)::VARCHAR FROM endorsements)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, crash))))
UNION ALL
FROM (SELECT 'restrictions' AS table_name, crash_id AS crash, COLUMNS(*)::VARCHAR FROM restrictions)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, crash))))
