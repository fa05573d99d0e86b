-- Each known measure with its column's range and its bin.
-- uses: store_measure_values
SELECT *, least(floor(10 * (value - lo) / (hi - lo)), 9)::INT AS bin
FROM store_measure_values
JOIN (
    SELECT column_name, if(min(value) = max(value), 0.5, 0) AS pad,
        min(value) - pad AS lo, max(value) + pad AS hi
    FROM store_measure_values
    GROUP BY column_name
) USING (column_name)
WHERE value IS NOT NULL
