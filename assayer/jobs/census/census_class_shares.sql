-- uses: census_complete_rows
SELECT *, (sum(row_count) OVER (PARTITION BY split))::BIGINT AS split_rows,
    row_count / split_rows AS share
FROM (SELECT split, income, count(*) AS row_count FROM census_complete_rows GROUP BY ALL)
