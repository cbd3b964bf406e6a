SELECT veh_color_id, count(crash_id) AS row_count
FROM units
WHERE veh_color_id NOT IN {{missing_tokens}}
GROUP BY ALL
