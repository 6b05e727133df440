-- Calls with a known origin country code other than CA and US.
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM call_messages
), calls AS (
    SELECT "partition", "offset", "timestamp",
           json_extract_string(j, '$.from_address') AS from_address,
           json_extract_string(j, '$.from_country_code') AS from_country_code
    FROM (SELECT *, TRY(CAST(TRY(decode(value)) AS JSON)) AS j FROM records)
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
)
SELECT * FROM calls WHERE from_country_code IS NOT NULL AND from_country_code NOT IN ('CA', 'US')
