WITH known AS (SELECT * FROM store_orders WHERE NOT isnan(sales))
SELECT 'overall' AS scope, customer_id,
    (row_number() OVER (ORDER BY sales DESC, row_id))::INT AS place, row_id, sales
FROM known QUALIFY place <= 10
UNION ALL
SELECT 'customer', customer_id,
    (row_number() OVER (PARTITION BY customer_id ORDER BY sales DESC, row_id))::INT AS place,
    row_id, sales
FROM known QUALIFY place <= 3
