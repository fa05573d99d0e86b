SELECT player_id, try_cast(trim(p.dob, ' ') AS DATE) AS dob, field_position,
    try_cast(trim(p.salary, ' ') AS DOUBLE) AS salary, clubname
FROM player_rows p
WHERE player_id IS NOT NULL AND length(field_position) <= 64 AND coalesce(length(clubname), 0) <= 64
    AND regexp_full_match(p.dob, ' *[1-9][0-9]{3}-[0-9]{2}-[0-9]{2} *')
    AND try_cast(trim(p.dob, ' ') AS DATE) IS NOT NULL
    AND regexp_full_match(p.salary, ' *-?[0-9]{1,18}(\.[0-9]+)? *')
