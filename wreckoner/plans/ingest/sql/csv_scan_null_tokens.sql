WITH {{delivered_tables}}
SELECT CASE WHEN CAST(COLUMNS(*) AS VARCHAR) NOT IN {{missing_tokens}} THEN COLUMNS(*) END
FROM delivered_persons
