-- Threat level of each chat analysis by keyword rules, first match wins.
WITH parsed AS (
    SELECT completion_id, body, TRY(CAST(body AS JSON)) AS j FROM completion_log
), texts AS (
    SELECT completion_id, body,
           CASE WHEN body IS NULL THEN 'TIMEOUT'
                WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.choices') = 'ARRAY'
                     AND json_array_length(j, '$.choices') > 0 THEN
                    CASE WHEN json_type(j, '$.choices[0].message.content') IS NULL THEN ''
                         WHEN json_type(j, '$.choices[0].message.content') = 'NULL' THEN 'null'
                         ELSE json_extract_string(j, '$.choices[0].message.content') END
                ELSE 'Error parsing response' END AS analysis
    FROM parsed
)
SELECT completion_id, analysis,
       CASE WHEN body IS NULL THEN 'UNKNOWN'
            WHEN contains(lower(analysis), 'critical') OR contains(lower(analysis), 'severe') THEN 'CRITICAL'
            WHEN contains(lower(analysis), 'high risk') OR contains(lower(analysis), 'suspicious') THEN 'HIGH'
            WHEN contains(lower(analysis), 'moderate') THEN 'MEDIUM'
            ELSE 'LOW' END AS threat_level
FROM texts
