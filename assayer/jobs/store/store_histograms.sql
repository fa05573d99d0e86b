-- uses: store_measure_bins
SELECT column_name, wanted::INT AS bin, lo + wanted * (hi - lo) / 10 AS bin_low,
    lo + (wanted + 1) * (hi - lo) / 10 AS bin_high, count(*) FILTER (b.bin = wanted) AS n
FROM store_measure_bins b, range(10) r(wanted)
GROUP BY column_name, wanted, lo, hi
