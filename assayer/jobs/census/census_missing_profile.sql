-- uses: census_parsed
SELECT column_name, row_count, row_count - known AS missing,
    100 * missing / row_count AS missing_pct
FROM (
    UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM census_parsed)
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE known
)
WHERE known < row_count
