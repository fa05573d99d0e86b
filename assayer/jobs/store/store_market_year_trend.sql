SELECT market, year(order_date)::INT AS order_year, count(*) AS line_count,
    sum(sales) FILTER (NOT isnan(sales)) AS sales
FROM store_orders
GROUP BY ALL
