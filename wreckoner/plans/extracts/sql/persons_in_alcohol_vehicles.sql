SELECT *
FROM persons
SEMI JOIN (SELECT * FROM units WHERE {{alcohol_is_factor}}) USING (crash_id, unit_nbr)
