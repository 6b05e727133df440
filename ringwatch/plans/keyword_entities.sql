-- Fallback keyword tags of every note.
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM note_messages
), parsed AS (
    SELECT *, TRY(CAST(TRY(decode(value)) AS JSON)) AS j FROM records
), notes AS (
    SELECT "partition", "offset",
           coalesce(json_extract_string(j, '$.can'), 'null') AS can,
           coalesce(json_extract_string(j, '$.note_type'), 'UNKNOWN') AS note_type,
           coalesce(json_extract_string(j, '$.text'), 'null') AS text
    FROM parsed
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
      AND json_type(j, '$.can') IS NOT NULL AND json_type(j, '$.note_type') IS NOT NULL
      AND json_type(j, '$.text') IS NOT NULL
)
SELECT "partition", "offset",
       CASE WHEN contains(lower(text), 'internet') OR contains(lower(text), 'phone') THEN ['telecom_service'] ELSE []::VARCHAR[] END AS SERVICE,
       CASE WHEN contains(lower(text), 'problem') OR contains(lower(text), 'complaint') THEN ['customer_issue'] ELSE []::VARCHAR[] END AS ISSUE,
       CASE WHEN contains(lower(text), '$') OR contains(lower(text), 'dollar') THEN ['payment_related'] ELSE []::VARCHAR[] END AS AMOUNT,
       []::VARCHAR[] AS PERSON, []::VARCHAR[] AS ACTION, []::VARCHAR[] AS ORG, []::VARCHAR[] AS LOCATION
FROM notes
