-- Service-side checks of every note: 422 for empty text, 400 for white space only, else 200.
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
SELECT "partition", "offset", can, note_type, text,
       CASE WHEN text = '' THEN 422
            WHEN regexp_full_match(text, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') THEN 400
            ELSE 200 END AS status
FROM notes
