-- Note messages that are not notes, with the first reason.
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", value FROM note_messages
), parsed AS (
    SELECT *, TRY(decode(value)) AS txt, TRY(CAST(TRY(decode(value)) AS JSON)) AS j FROM records
), judged AS (
    SELECT *, CASE
        WHEN value IS NULL OR octet_length(value) = 0 OR txt IS NULL OR j IS NULL THEN 'not_json'
        WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
        WHEN json_type(j, '$.can') IS NULL OR json_type(j, '$.note_type') IS NULL OR json_type(j, '$.text') IS NULL
             THEN 'missing_field' END AS reason
    FROM parsed
)
SELECT "partition", "offset", txt AS value, reason FROM judged WHERE reason IS NOT NULL
