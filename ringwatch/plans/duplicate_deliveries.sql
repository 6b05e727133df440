-- Records repeating an earlier record's value and timestamp under another offset.
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM call_messages WHERE value IS NOT NULL
), grouped AS (
    SELECT *, count(*) OVER g AS copies,
           first_value("partition") OVER (g ORDER BY "partition", "offset") AS first_partition,
           first_value("offset") OVER (g ORDER BY "partition", "offset") AS first_offset
    FROM records
    WINDOW g AS (PARTITION BY value, "timestamp")
)
SELECT "partition", "offset", first_partition, first_offset, copies
FROM grouped
WHERE copies >= 2 AND NOT ("partition" = first_partition AND "offset" = first_offset)
