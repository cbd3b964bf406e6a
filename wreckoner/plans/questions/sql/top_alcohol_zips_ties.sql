SELECT *
FROM ({{alcohol_crashes_per_zip}})
WHERE zip NOT IN {{missing_tokens}}
QUALIFY rank() OVER (ORDER BY crash_count DESC) <= 5
