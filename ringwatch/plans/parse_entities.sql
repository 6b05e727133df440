-- Successful model replies read into seven entity arrays.
WITH ok AS (
    SELECT exchange_id, TRY(CAST(TRY(decode(reply)) AS JSON)) AS j FROM entity_exchanges WHERE status = 200
), objects AS (
    SELECT exchange_id, coalesce(json_type(j) = 'OBJECT', false) AS parsed, j FROM ok
)
SELECT exchange_id, parsed,
    CASE WHEN parsed AND json_type(j, '$.SERVICE') = 'ARRAY' THEN list_transform(json_extract(j, '$.SERVICE[*]'), lambda e: CASE json_type(e) WHEN 'VARCHAR' THEN e ->> '$' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN '' ELSE e::VARCHAR END) ELSE [] END AS SERVICE,
    CASE WHEN parsed AND json_type(j, '$.ISSUE') = 'ARRAY' THEN list_transform(json_extract(j, '$.ISSUE[*]'), lambda e: CASE json_type(e) WHEN 'VARCHAR' THEN e ->> '$' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN '' ELSE e::VARCHAR END) ELSE [] END AS ISSUE,
    CASE WHEN parsed AND json_type(j, '$.AMOUNT') = 'ARRAY' THEN list_transform(json_extract(j, '$.AMOUNT[*]'), lambda e: CASE json_type(e) WHEN 'VARCHAR' THEN e ->> '$' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN '' ELSE e::VARCHAR END) ELSE [] END AS AMOUNT,
    CASE WHEN parsed AND json_type(j, '$.PERSON') = 'ARRAY' THEN list_transform(json_extract(j, '$.PERSON[*]'), lambda e: CASE json_type(e) WHEN 'VARCHAR' THEN e ->> '$' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN '' ELSE e::VARCHAR END) ELSE [] END AS PERSON,
    CASE WHEN parsed AND json_type(j, '$.ACTION') = 'ARRAY' THEN list_transform(json_extract(j, '$.ACTION[*]'), lambda e: CASE json_type(e) WHEN 'VARCHAR' THEN e ->> '$' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN '' ELSE e::VARCHAR END) ELSE [] END AS ACTION,
    CASE WHEN parsed AND json_type(j, '$.ORG') = 'ARRAY' THEN list_transform(json_extract(j, '$.ORG[*]'), lambda e: CASE json_type(e) WHEN 'VARCHAR' THEN e ->> '$' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN '' ELSE e::VARCHAR END) ELSE [] END AS ORG,
    CASE WHEN parsed AND json_type(j, '$.LOCATION') = 'ARRAY' THEN list_transform(json_extract(j, '$.LOCATION[*]'), lambda e: CASE json_type(e) WHEN 'VARCHAR' THEN e ->> '$' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN '' ELSE e::VARCHAR END) ELSE [] END AS LOCATION
FROM objects
