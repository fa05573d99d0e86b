-- uses: campaign_number_values
SELECT column_name, bin::INT AS bin, lo + bin * (hi - lo) / 10 AS bin_low,
    lo + (bin + 1) * (hi - lo) / 10 AS bin_high,
    count(*) FILTER (least(floor(10 * (x - lo) / (hi - lo)), 9) = bin) AS n
FROM campaign_number_values
JOIN (
    SELECT column_name, if(min(x) = max(x), 0.5, 0)::DOUBLE AS pad,
        min(x) - pad AS lo, max(x) + pad AS hi
    FROM campaign_number_values
    GROUP BY column_name
) USING (column_name), range(10) r(bin)
WHERE x IS NOT NULL
GROUP BY column_name, r.bin, lo, hi
