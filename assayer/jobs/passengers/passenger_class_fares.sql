-- uses: passenger_known_values
SELECT pclass, count(*) AS n, count(*) - count(fare) AS unknown_fares,
    avg(fare / total_family) AS mean_fare_per_head,
    count(*) FILTER (fare / total_family < 0.01) AS no_fare
FROM passenger_known_values
GROUP BY pclass
