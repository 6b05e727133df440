-- Call records more than 30 s behind the newest earlier record of their partition.
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM call_messages
), prior AS (
    SELECT *, max(epoch_us("timestamp")) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM records
)
SELECT "partition", "offset", "timestamp", floor((newest - epoch_us("timestamp")) / 1000)::BIGINT AS lag_ms
FROM prior
WHERE newest - epoch_us("timestamp") > 30000000
