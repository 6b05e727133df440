-- The detector's log line for every international window count.
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM call_messages
), calls AS (
    SELECT "timestamp", json_extract_string(j, '$.from_address') AS from_address
    FROM (SELECT "timestamp", TRY(CAST(TRY(decode(value)) AS JSON)) AS j FROM records)
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
), intl AS (
    SELECT substr(from_address, 1, 4) AS country_prefix, epoch_us("timestamp") // 1000 AS ms
    FROM calls WHERE from_address LIKE '+%' AND from_address NOT LIKE '+1%'
), counts AS (
    SELECT country_prefix, ms - ms % 300000 AS window_start, count(*) AS calls FROM intl GROUP BY ALL
)
SELECT country_prefix, window_start,
       'CallCount{prefix=' || country_prefix || ', calls=' || calls || ', window=[' || window_start || '-'
       || (window_start + 300000) || ']}' AS line
FROM counts
