-- uses: passenger_known_values, passenger_feature_codes
WITH candidates AS (
    SELECT passenger_id, feature, code FROM passenger_feature_codes
    WHERE feature IN ('sex', 'fare_per_head', 'embarked', 'title', 'social_class')
    UNION ALL SELECT passenger_id, 'pay_no_fare', (code = 0)::INT FROM passenger_feature_codes
    WHERE feature = 'fare_per_head'
    UNION ALL SELECT passenger_id, 'pclass', pclass FROM passenger_known_values
    UNION ALL SELECT passenger_id, 'total_family', total_family FROM passenger_known_values
)
SELECT (row_number() OVER (ORDER BY abs_r DESC, feature))::INT AS place, *
FROM (
    SELECT feature, round_even(abs(nullif(corr(code, age), 'NaN'::DOUBLE)), 2) AS abs_r
    FROM candidates JOIN passenger_known_values USING (passenger_id)
    GROUP BY feature
)
WHERE abs_r IS NOT NULL
QUALIFY place <= 5
