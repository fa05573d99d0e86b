SELECT table_name, column_name, ordinal_position::INT AS ordinal,
    CASE data_type WHEN 'DOUBLE' THEN 'float' WHEN 'VARCHAR' THEN 'text'
        WHEN 'TIMESTAMP' THEN 'timestamp' ELSE 'integer' END AS type_family,
    FALSE AS is_required, row_count
FROM information_schema.columns
JOIN (
    SELECT 'store_orders' AS table_name, count(*) AS row_count FROM store_orders
    UNION ALL SELECT 'player_rows', count(*) FROM player_rows
) USING (table_name)
UNION ALL
SELECT 'players', *, 0
FROM (VALUES ('player_id', 1, 'integer', TRUE), ('dob', 2, 'date', TRUE),
    ('field_position', 3, 'text', TRUE), ('salary', 4, 'float', TRUE),
        ('clubname', 5, 'text', FALSE))
