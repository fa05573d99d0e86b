-- The parsed lines without gaps, numbered and split in file order.
-- uses: census_parsed
SELECT *, row_number() OVER (ORDER BY line_no) AS row_no,
    if(row_no <= 20000 * count(*) OVER () // 30162, 'train', 'test') AS split
FROM census_parsed
WHERE COLUMNS(*) IS NOT NULL
