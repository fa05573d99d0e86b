-- uses: campaign_number_values
SELECT a.column_name AS column_a, b.column_name AS column_b, regr_count(a.x, b.x)::BIGINT AS n,
    nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS r
FROM campaign_number_values a JOIN campaign_number_values b USING (contact_id)
GROUP BY ALL
