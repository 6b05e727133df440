-- All calls per 4-character prefix (missing number as '+0000') and 5-minute window, with log lines.
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM call_messages
), calls AS (
    SELECT "timestamp", json_extract_string(j, '$.from_address') AS from_address
    FROM (SELECT "timestamp", TRY(CAST(TRY(decode(value)) AS JSON)) AS j FROM records)
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
), keyed AS (
    SELECT substr(coalesce(from_address, '+0000'), 1, 4) AS country_prefix, (epoch_us("timestamp") // 1000) AS ms
    FROM calls
), counts AS (
    SELECT country_prefix, ms - ms % 300000 AS window_start, ms - ms % 300000 + 300000 AS window_end,
           count(*) AS calls
    FROM keyed GROUP BY ALL
)
SELECT *, 'Country Prefix: ' || country_prefix || ', Call Count: ' || calls AS line FROM counts
