SELECT dimension, member, count(*) AS line_count, sum(sales) FILTER (NOT isnan(sales)) AS sales
FROM store_orders UNPIVOT INCLUDE NULLS (member FOR dimension IN (market, category, sub_category))
GROUP BY ALL
