-- uses: passenger_known_values
SELECT sex, raw_title, coalesce(seen, 0) AS n,
    (sum(seen) OVER (PARTITION BY sex))::BIGINT AS sex_total,
    (sum(seen) OVER (PARTITION BY raw_title))::BIGINT AS title_total,
    (sum(seen) OVER ())::BIGINT AS grand_total,
    n / sex_total AS sex_share, n / title_total AS title_share, n / grand_total AS grand_share
FROM (
    SELECT * FROM (SELECT DISTINCT sex FROM passenger_known_values),
        (SELECT DISTINCT raw_title FROM passenger_known_values)
)
LEFT JOIN (SELECT sex, raw_title, count(*) AS seen FROM passenger_known_values GROUP BY ALL)
    USING (sex, raw_title)
