SELECT * EXCLUDE (change_type) FROM ({{latest_amendments}}) WHERE change_type <> 'DELETE'
