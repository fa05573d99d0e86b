-- uses: campaign_number_values
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
    min(x)::DOUBLE AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
    quantile_cont(x, 0.75) AS q3, max(x)::DOUBLE AS max_value
FROM campaign_number_values
GROUP BY column_name
