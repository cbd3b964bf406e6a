SELECT veh_make_id, veh_color_id, count(*) AS row_count
FROM units
GROUP BY veh_make_id, veh_color_id
QUALIFY row_number() OVER (
    PARTITION BY veh_make_id ORDER BY row_count DESC, veh_color_id NULLS LAST
) = 2
