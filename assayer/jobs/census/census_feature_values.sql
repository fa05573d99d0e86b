-- The features in long form, each with its number of levels.
-- uses: census_features
SELECT *, count(DISTINCT level_name) OVER (PARTITION BY feature) AS levels
FROM (
    UNPIVOT census_features ON COLUMNS(* EXCLUDE (line_no, row_no, split, income))
    INTO NAME feature VALUE level_name
)
