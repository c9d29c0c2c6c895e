WITH newest AS (
    SELECT * FROM {{account_answers}}
    QUALIFY row_number() OVER (PARTITION BY nick, tag ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT * FROM {{split_handles}} JOIN newest USING (nick, tag)
