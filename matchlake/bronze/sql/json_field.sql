SELECT response_id,
       coalesce(json_valid(body), false) AS is_json,
       try_cast(body AS JSON) ->> '$.gameName' AS field_value
FROM account_responses
