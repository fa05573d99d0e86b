-- uses: store_measure_bins
WITH placed AS (
    SELECT *, list_position(['sales', 'quantity', 'discount', 'profit', 'shipping_cost'],
        column_name) AS place
    FROM store_measure_bins
)
SELECT a.column_name AS column_a, b.column_name AS column_b, a.bin AS bin_a, b.bin AS bin_b,
    count(*) AS n
FROM placed a JOIN placed b ON a.line = b.line AND a.place < b.place
GROUP BY ALL
