-- Every number of every contact in long form.
SELECT contact_id, column_name, x
FROM campaign_contacts UNPIVOT INCLUDE NULLS (
    x FOR column_name IN (age, balance, contact_day, duration, campaign, pdays, previous))
