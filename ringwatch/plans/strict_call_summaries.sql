-- Summaries of call records holding all four address and location keys.
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", value FROM call_messages WHERE value IS NOT NULL
), parsed AS (
    SELECT *, TRY(CAST(TRY(decode(value)) AS JSON)) AS j FROM records
)
SELECT "partition", "offset",
       'CALL: ' || coalesce(json_extract_string(j, '$.from_address'), 'null') || ' ('
       || coalesce(json_extract_string(j, '$.from_location'), 'null') || ') -> '
       || coalesce(json_extract_string(j, '$.to_address'), 'null') || ' ('
       || coalesce(json_extract_string(j, '$.to_location'), 'null') || ')' AS summary
FROM parsed
WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
  AND json_type(j, '$.from_address') IS NOT NULL AND json_type(j, '$.to_address') IS NOT NULL
  AND json_type(j, '$.from_location') IS NOT NULL AND json_type(j, '$.to_location') IS NOT NULL
