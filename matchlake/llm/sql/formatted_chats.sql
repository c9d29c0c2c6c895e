WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations
    WHERE conv_id IS NOT NULL
),
placed AS (
    SELECT *, row_number() OVER so_far AS place,
           '<|im_start|>' || role || chr(10) AS header,
           text || '<|im_end|>' || chr(10) AS body,
           string_agg(md5(role) || md5(text), '') OVER so_far AS prefix,
           count(*) OVER (PARTITION BY conv_id) AS length
    FROM turns
    WINDOW so_far AS (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, sha256(text))
),
kept AS (
    SELECT min(conv_id) AS conv_id, count(*) AS copies
    FROM placed
    WHERE place = length AND prefix NOT IN (SELECT prefix FROM placed WHERE place < length)
    GROUP BY prefix
),
measured AS (
    SELECT *, sum(length(header || body)) OVER (PARTITION BY conv_id, part ORDER BY place) AS filled
    FROM (SELECT *, (place - 1) // 1000 AS part FROM placed JOIN kept USING (conv_id))
)
SELECT conv_id, part::INT AS part, copies, count(*)::INT AS n_turns,
       string_agg(header || body, '' ORDER BY place) AS text,
       coalesce(
           list({'start': (filled - length(body))::BIGINT, 'end': filled::BIGINT} ORDER BY place)
               FILTER (role = 'assistant'),
           []
       ) AS reply_spans
FROM measured
GROUP BY conv_id, part, copies
