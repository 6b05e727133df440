-- Model-service request body of every note.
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
SELECT "partition", "offset", json_object('text', text, 'note_type', note_type, 'can', can)::VARCHAR AS request
FROM notes
