-- International calls terminating on the network through a VoLTE provider.
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM call_messages
), calls AS (
    SELECT "partition", "offset", "timestamp",
           json_extract_string(j, '$.from_address') AS from_address,
           json_extract_string(j, '$.direction') AS direction,
           json_extract_string(j, '$.service_provider') AS service_provider
    FROM (SELECT *, TRY(CAST(TRY(decode(value)) AS JSON)) AS j FROM records)
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
)
SELECT "partition", "offset", "timestamp", from_address, substr(from_address, 1, 4) AS country_prefix,
       direction, service_provider
FROM calls
WHERE from_address LIKE '+%' AND from_address NOT LIKE '+1%'
  AND direction = 'Terminating' AND starts_with(service_provider, 'volte')
