-- uses: passenger_feature_codes
SELECT passenger_id, feature, code, (code - lo) / nullif(hi - lo, 0) AS scaled
FROM passenger_feature_codes
LEFT JOIN (
    SELECT feature, min(code) AS lo, max(code) AS hi
    FROM passenger_feature_codes
    WHERE survived IS NOT NULL
    GROUP BY feature
) USING (feature)
WHERE feature <> 'social_class'
