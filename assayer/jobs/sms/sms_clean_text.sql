-- DuckDB's patterns cannot look around. So each character that is not part of a word is fenced
-- by the marks U+10FFFE and U+10FFFF, and a stop word must stand between the fences of two of them.
WITH stop_words AS (
    SELECT string_agg(
        regexp_escape(regexp_replace(old_text, '([^\pL\pM_])',
            chr(1114110) || '\1' || chr(1114111), 'g')),
        '|' ORDER BY length(old_text) DESC) AS choices
    FROM recode_rules
    WHERE rule_set = 'stop_word'
), lowered AS (
    -- Unicode's two special cases: a final sigma, and the capital I with a dot.
    SELECT message_id, lower(replace(
        regexp_replace(coalesce(msg_text, ''), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'),
        'İ', 'i' || chr(775))) AS text
    FROM sms_messages
), fenced AS (
    SELECT message_id, chr(1114111) || regexp_replace(regexp_replace(text, '\p{Nd}', '', 'g'),
        '([^\pL\pM_])', chr(1114110) || '\1' || chr(1114111), 'g') || chr(1114110) AS text
    FROM lowered
), stripped AS (
    SELECT message_id,
        regexp_replace(text, '\x{10FFFF}(' || coalesce(choices, '') || ')\x{10FFFE}', '', 'g')
            AS text
    FROM fenced, stop_words
)
SELECT message_id, regexp_replace(regexp_replace(text, '[\pP\pS\x{10FFFE}\x{10FFFF}]', '', 'g'),
    '[\pZ\t-\r\x{85}]+', ' ', 'g') AS clean_text
FROM stripped
