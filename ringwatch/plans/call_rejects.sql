-- Call messages that are not JSON objects, with the reason.
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM call_messages
), parsed AS (
    SELECT *, TRY(decode(value)) AS txt, TRY(CAST(TRY(decode(value)) AS JSON)) AS j FROM records
), judged AS (
    SELECT *, CASE
        WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
        WHEN txt IS NULL OR j IS NULL THEN 'not_json'
        WHEN json_type(j) <> 'OBJECT' THEN 'not_object' END AS reason
    FROM parsed
)
SELECT "partition", "offset", "timestamp", txt AS value, reason FROM judged WHERE reason IS NOT NULL
