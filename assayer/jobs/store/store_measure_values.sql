-- Every measure of every order line in long form, with NaN as null.
SELECT line, market, column_name, CASE WHEN NOT isnan(value) THEN value END AS value
FROM (
    SELECT row_number() OVER () AS line, market, sales, quantity::DOUBLE AS quantity, discount,
        profit, shipping_cost
    FROM store_orders
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (sales, quantity, discount, profit,
    shipping_cost))
