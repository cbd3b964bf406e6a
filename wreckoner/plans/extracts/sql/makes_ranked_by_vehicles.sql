SELECT *, rank() OVER (ORDER BY vehicle_count DESC) AS make_rank
FROM ({{vehicles_per_make}})
QUALIFY make_rank BETWEEN 5 AND 15
