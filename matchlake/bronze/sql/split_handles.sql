WITH halves AS (
    SELECT request_id,
           coalesce(contains(handle, '#'), false) AS is_valid,
           left(handle, nullif(strpos(handle, '#'), 0) - 1) AS nick,
           substr(handle, nullif(strpos(handle, '#'), 0) + 1) AS tag
    FROM roster
)
SELECT request_id, is_valid,
       regexp_replace(nick, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS nick,
       regexp_replace(tag, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS tag
FROM halves
