-- Every 100th successful model reply per partition with the running mean latency.
WITH enriched AS (
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM note_messages
), parsed AS (
    SELECT *, TRY(CAST(TRY(decode(value)) AS JSON)) AS j FROM records
), notes AS (
    SELECT "partition", "offset",
           coalesce(json_extract_string(j, '$.can'), 'null') AS can,
           coalesce(json_extract_string(j, '$.note_type'), 'UNKNOWN') AS note_type,
           coalesce(json_extract_string(j, '$.text'), 'null') AS text,
           CASE WHEN json_type(j, '$.timestamp') IS NULL THEN (epoch_us("timestamp") // 1000)
                WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.timestamp') AS BIGINT)
                WHEN json_type(j, '$.timestamp') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.timestamp'), '[0-9]+')
                     THEN coalesce(TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT), 0)
                ELSE 0 END AS ts
    FROM parsed
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
      AND json_type(j, '$.can') IS NOT NULL AND json_type(j, '$.note_type') IS NOT NULL
      AND json_type(j, '$.text') IS NOT NULL
), requests AS (
    SELECT *, CAST(decode(request) AS JSON) AS rq FROM entity_exchanges
), first_reply AS (
    SELECT rq ->> '$.text' AS text, rq ->> '$.note_type' AS note_type, rq ->> '$.can' AS can,
           arg_min(struct_pack(status, sent_at, latency_ms, reply), exchange_id) AS x
    FROM requests GROUP BY ALL
), joined AS (
    SELECT n.*, f.x.status AS status, f.x.sent_at AS sent_at, f.x.latency_ms AS latency_ms,
           CASE WHEN f.x.status = 200 THEN TRY(CAST(TRY(decode(f.x.reply)) AS JSON)) END AS rj
    FROM notes n LEFT JOIN first_reply f USING (text, note_type, can)
), usable AS (
    SELECT *, coalesce(json_type(rj) = 'OBJECT', false) AS ok FROM joined
)
SELECT "partition", "offset", can, note_type, text, ts AS "timestamp", status::INTEGER AS status,
    CASE WHEN ok AND json_type(rj, '$.SERVICE') = 'ARRAY' THEN list_transform(json_extract(rj, '$.SERVICE[*]'), lambda e: CASE json_type(e) WHEN 'VARCHAR' THEN e ->> '$' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN '' ELSE e::VARCHAR END) ELSE [] END AS SERVICE,
    CASE WHEN ok AND json_type(rj, '$.ISSUE') = 'ARRAY' THEN list_transform(json_extract(rj, '$.ISSUE[*]'), lambda e: CASE json_type(e) WHEN 'VARCHAR' THEN e ->> '$' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN '' ELSE e::VARCHAR END) ELSE [] END AS ISSUE,
    CASE WHEN ok AND json_type(rj, '$.AMOUNT') = 'ARRAY' THEN list_transform(json_extract(rj, '$.AMOUNT[*]'), lambda e: CASE json_type(e) WHEN 'VARCHAR' THEN e ->> '$' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN '' ELSE e::VARCHAR END) ELSE [] END AS AMOUNT,
    CASE WHEN ok AND json_type(rj, '$.PERSON') = 'ARRAY' THEN list_transform(json_extract(rj, '$.PERSON[*]'), lambda e: CASE json_type(e) WHEN 'VARCHAR' THEN e ->> '$' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN '' ELSE e::VARCHAR END) ELSE [] END AS PERSON,
    CASE WHEN ok AND json_type(rj, '$.ACTION') = 'ARRAY' THEN list_transform(json_extract(rj, '$.ACTION[*]'), lambda e: CASE json_type(e) WHEN 'VARCHAR' THEN e ->> '$' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN '' ELSE e::VARCHAR END) ELSE [] END AS ACTION,
    CASE WHEN ok AND json_type(rj, '$.ORG') = 'ARRAY' THEN list_transform(json_extract(rj, '$.ORG[*]'), lambda e: CASE json_type(e) WHEN 'VARCHAR' THEN e ->> '$' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN '' ELSE e::VARCHAR END) ELSE [] END AS ORG,
    CASE WHEN ok AND json_type(rj, '$.LOCATION') = 'ARRAY' THEN list_transform(json_extract(rj, '$.LOCATION[*]'), lambda e: CASE json_type(e) WHEN 'VARCHAR' THEN e ->> '$' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN '' ELSE e::VARCHAR END) ELSE [] END AS LOCATION,
    CASE WHEN status IS NOT NULL THEN latency_ms ELSE 0 END AS inference_ms,
    CASE WHEN status IS NOT NULL THEN (epoch_us(sent_at) // 1000) + latency_ms - ts ELSE 0 END AS e2e_latency_ms
FROM usable
), ranked AS (
    SELECT "partition", inference_ms, e2e_latency_ms,
           row_number() OVER w AS successes, sum(inference_ms) OVER w AS total_ms
    FROM enriched WHERE status = 200
    WINDOW w AS (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT "partition", successes, floor(total_ms / successes)::BIGINT AS avg_inference_ms,
       inference_ms AS last_inference_ms, e2e_latency_ms AS last_e2e_latency_ms
FROM ranked WHERE successes % 100 = 0
