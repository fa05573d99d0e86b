SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY row_no) AS customer_row_no
FROM (
    SELECT row_number() OVER (ORDER BY order_date NULLS LAST, row_id) AS row_no,
        row_id, customer_id, order_date
    FROM store_orders
)
