SELECT * FROM store_orders
WHERE COLUMNS(*) IS NOT NULL
    AND NOT (isnan(sales) OR isnan(discount) OR isnan(profit) OR isnan(shipping_cost))
