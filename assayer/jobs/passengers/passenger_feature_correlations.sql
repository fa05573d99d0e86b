-- uses: passenger_feature_codes
SELECT a.feature AS feature_a, b.feature AS feature_b,
    round_even(abs(nullif(corr(a.code, b.code), 'NaN'::DOUBLE)), 2) AS abs_r,
    coalesce(abs_r > 0.5, FALSE) AS is_strong
FROM passenger_feature_codes a JOIN passenger_feature_codes b USING (passenger_id)
WHERE a.feature < b.feature
GROUP BY a.feature, b.feature
