-- uses: store_measure_values
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS n,
    nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS r
FROM store_measure_values a JOIN store_measure_values b USING (line)
GROUP BY ALL
