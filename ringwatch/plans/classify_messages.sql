-- Each call message labelled as compact JSON or plain string.
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", value FROM call_messages WHERE value IS NOT NULL
), parsed AS (
    SELECT *, decode(value) AS v, TRY(json(decode(value))) AS j FROM records
)
SELECT "partition", "offset",
       CASE WHEN v = '' THEN 'JSON Message: '
            WHEN j IS NOT NULL THEN 'JSON Message: ' || j::VARCHAR
            ELSE 'String Message: ' || v END AS label
FROM parsed
