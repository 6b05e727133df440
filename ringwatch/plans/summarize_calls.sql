-- One-line summary of every call message; broken JSON objects give no row.
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", value FROM call_messages WHERE value IS NOT NULL
), parsed AS (
    SELECT *, decode(value) AS v, TRY(CAST(decode(value) AS JSON)) AS j FROM records
), summarized AS (
    SELECT "partition", "offset",
           CASE WHEN v = '' OR j IS NOT NULL THEN
                    'CALL: ' || coalesce(CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.from_address') END, 'Unknown')
                    || ' (' || coalesce(CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.from_location') END, 'Unknown Location')
                    || ') -> ' || coalesce(CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.to_address') END, 'Unknown')
                    || ' (' || coalesce(CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.to_location') END, 'Unknown Location')
                    || ') [Zone: ' || coalesce(CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.capture_zone') END, 'Unknown Zone') || ']'
                WHEN NOT starts_with(trim(v, chr(32) || chr(9) || chr(10) || chr(13)), '{') THEN 'NON-JSON: ' || v
           END AS summary
    FROM parsed
)
SELECT * FROM summarized WHERE summary IS NOT NULL
