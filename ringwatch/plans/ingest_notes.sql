-- Typed notes: JSON objects with can, note_type and text keys, nulls read as the service does.
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM note_messages
), parsed AS (
    SELECT *, TRY(CAST(TRY(decode(value)) AS JSON)) AS j FROM records
), notes AS (
    SELECT * FROM parsed
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
      AND json_type(j, '$.can') IS NOT NULL AND json_type(j, '$.note_type') IS NOT NULL
      AND json_type(j, '$.text') IS NOT NULL
)
SELECT "partition", "offset",
       coalesce(json_extract_string(j, '$.can'), 'null') AS can,
       coalesce(json_extract_string(j, '$.note_type'), 'UNKNOWN') AS note_type,
       coalesce(json_extract_string(j, '$.text'), 'null') AS text,
       CASE WHEN json_type(j, '$.timestamp') IS NULL THEN (epoch_us("timestamp") // 1000)
            WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.timestamp') AS BIGINT)
            WHEN json_type(j, '$.timestamp') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.timestamp'), '[0-9]+')
                 THEN coalesce(TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT), 0)
            ELSE 0 END AS "timestamp",
       CASE WHEN json_type(j, '$.metadata') = 'OBJECT' AND json_type(j, '$.metadata.source') NOT IN ('OBJECT', 'ARRAY', 'NULL')
            THEN json_extract_string(j, '$.metadata.source') END AS meta_source,
       CASE WHEN json_type(j, '$.metadata') = 'OBJECT' AND json_type(j, '$.metadata.row_index') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(j, '$.metadata.row_index') AS BIGINT) END AS meta_row_index,
       CASE WHEN json_type(j, '$.metadata') = 'OBJECT' AND json_type(j, '$.metadata.generation_time') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(j, '$.metadata.generation_time') AS BIGINT) END AS meta_generation_time
FROM notes
