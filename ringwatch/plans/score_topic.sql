-- Each raw note message's earliest recorded model reply, or an error envelope.
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", value FROM note_messages WHERE value IS NOT NULL
), parsed AS (
    SELECT *, decode(value) AS v, TRY(CAST(decode(value) AS JSON)) AS j FROM records
), keyed AS (
    SELECT "partition", "offset", v,
           CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.text') = 'VARCHAR' THEN j ->> '$.text' END AS text,
           CASE WHEN json_type(j) = 'OBJECT' THEN
                CASE WHEN json_type(j, '$.note_type') IS NULL THEN 'UNKNOWN'
                     WHEN json_type(j, '$.note_type') = 'VARCHAR' THEN j ->> '$.note_type' END END AS note_type,
           CASE WHEN json_type(j) = 'OBJECT' THEN
                CASE WHEN json_type(j, '$.can') IS NULL THEN ''
                     WHEN json_type(j, '$.can') = 'VARCHAR' THEN j ->> '$.can' END END AS can
    FROM parsed
), requests AS (
    SELECT *, CAST(decode(request) AS JSON) AS rq FROM entity_exchanges
), first_reply AS (
    SELECT rq ->> '$.text' AS text, rq ->> '$.note_type' AS note_type, rq ->> '$.can' AS can,
           arg_min(struct_pack(status, error, reply), exchange_id) AS x
    FROM requests GROUP BY ALL
)
SELECT k."partition", k."offset",
       CASE WHEN f.x.status IS NOT NULL THEN decode(f.x.reply)
            ELSE json_object('error', coalesce(f.x.error, 'no recorded reply'), 'input', k.v)::VARCHAR END AS result
FROM keyed k LEFT JOIN first_reply f
  ON k.text = f.text AND k.note_type = f.note_type AND k.can = f.can
