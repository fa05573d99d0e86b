-- uses: sms_clean_text
SELECT message_id, term, count(*) AS n
FROM (SELECT message_id, unnest(string_split(clean_text, ' ')) AS term FROM sms_clean_text)
WHERE length(term) >= 3
GROUP BY ALL
