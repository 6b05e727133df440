-- Latency per reply status: count, mean, min, max and the upper-middle median.
WITH ranked AS (
    SELECT status, latency_ms,
           row_number() OVER (PARTITION BY status ORDER BY latency_ms) - 1 AS pos,
           count(*) OVER (PARTITION BY status) AS n
    FROM entity_exchanges WHERE status IS NOT NULL
)
SELECT status::INTEGER AS status, count(*) AS requests, avg(latency_ms)::DOUBLE AS avg_ms,
       min(latency_ms) AS min_ms, max(latency_ms) AS max_ms,
       max(CASE WHEN pos = n // 2 THEN latency_ms END) AS median_ms
FROM ranked GROUP BY status
