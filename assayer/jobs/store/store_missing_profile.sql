WITH counts AS (
    UNPIVOT (
        SELECT count(COLUMNS(*))
        FROM (
            SELECT * EXCLUDE (sales, discount, profit, shipping_cost),
                CASE WHEN NOT isnan(COLUMNS('^(sales|discount|profit|shipping_cost)$')) THEN 1 END
            FROM store_orders
        )
    ) ON COLUMNS(*) INTO NAME column_name VALUE known
)
SELECT column_name, ordinal_position::INT AS ordinal,
    CASE data_type WHEN 'DOUBLE' THEN 'float' WHEN 'VARCHAR' THEN 'text'
        WHEN 'TIMESTAMP' THEN 'timestamp' ELSE 'integer' END AS type_family,
    row_count, known, row_count - known AS missing,
    100 * missing / nullif(row_count, 0) AS missing_pct,
    avg(100 * (row_count - known) / nullif(row_count, 0)) OVER () AS table_missing_pct
FROM (SELECT *, (SELECT count(*) FROM store_orders) AS row_count FROM counts)
JOIN information_schema.columns USING (column_name)
WHERE table_name = 'store_orders'
