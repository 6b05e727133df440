-- Calls from numbers starting with '+' but not '+1', with their 4-character prefix.
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM call_messages
), calls AS (
    SELECT "partition", "offset", "timestamp",
           json_extract_string(j, '$.from_address') AS from_address,
           json_extract_string(j, '$.from_country_code') AS from_country_code,
           json_extract_string(j, '$.call_id') AS call_id
    FROM (SELECT *, TRY(CAST(TRY(decode(value)) AS JSON)) AS j FROM records)
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
)
SELECT "partition", "offset", "timestamp", from_address, from_country_code, call_id,
       substr(from_address, 1, 4) AS country_prefix
FROM calls
WHERE from_address LIKE '+%' AND from_address NOT LIKE '+1%'
