-- uses: campaign_numeric_summary
SELECT contact_id, bool_or(column_name = 'pdays') AS pdays_out,
    bool_or(column_name = 'previous') AS previous_out,
    bool_or(column_name = 'campaign') AS campaign_out,
    count(*)::INT AS extreme_columns, count(*) > 2 AS to_drop
FROM campaign_contacts UNPIVOT (x FOR column_name IN (pdays, previous, campaign))
JOIN campaign_numeric_summary USING (column_name)
WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)
GROUP BY contact_id
