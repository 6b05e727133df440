-- Distinct note messages, the seconds their broker timestamps span, and the rate.
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM note_messages
), stats AS (
    SELECT count(*) AS messages,
           (max(epoch_us("timestamp")) - min(epoch_us("timestamp"))) / 1000000.0 AS elapsed_seconds
    FROM records
)
SELECT messages, coalesce(elapsed_seconds, 0.0)::DOUBLE AS elapsed_seconds,
       CASE WHEN elapsed_seconds > 0 THEN messages / elapsed_seconds ELSE 0.0 END::DOUBLE AS rate
FROM stats
