-- Analysis text of each recorded chat reply: first choice's content, or a fixed marker.
WITH parsed AS (
    SELECT completion_id, body, TRY(CAST(body AS JSON)) AS j FROM completion_log
)
SELECT completion_id,
       CASE WHEN body IS NULL THEN 'TIMEOUT'
            WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.choices') = 'ARRAY'
                 AND json_array_length(j, '$.choices') > 0 THEN
                CASE WHEN json_type(j, '$.choices[0].message.content') IS NULL THEN ''
                     WHEN json_type(j, '$.choices[0].message.content') = 'NULL' THEN 'null'
                     ELSE json_extract_string(j, '$.choices[0].message.content') END
            ELSE 'Error parsing response' END AS analysis
FROM parsed
