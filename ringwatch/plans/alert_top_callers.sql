-- Top five calling numbers of each spike alert's prefix and window.
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM call_messages
), calls AS (
    SELECT "timestamp", json_extract_string(j, '$.from_address') AS from_address
    FROM (SELECT "timestamp", TRY(CAST(TRY(decode(value)) AS JSON)) AS j FROM records)
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
), intl AS (
    SELECT substr(from_address, 1, 4) AS country_prefix, from_address, (epoch_us("timestamp") // 1000) AS ms
    FROM calls WHERE from_address LIKE '+%' AND from_address NOT LIKE '+1%'
), counts AS (
    SELECT country_prefix, ms - ms % 300000 + 300000 AS window_end, count(*) AS calls
    FROM intl GROUP BY ALL
), framed AS (
    SELECT *, count(*) OVER w AS n, sum(calls) OVER w AS s, sum(calls * calls) OVER w AS q
    FROM counts
    WINDOW w AS (PARTITION BY country_prefix ORDER BY window_end ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
), scored AS (
    SELECT *, s::DOUBLE / n AS mean FROM framed
), alerts AS (
    SELECT country_prefix, window_end, calls AS alert_calls FROM scored
    WHERE calls > 10 AND calls > mean + 3.0 * (CASE WHEN n >= 2 THEN sqrt(greatest(0.0, q::DOUBLE / n - mean * mean)) ELSE 0.0 END)
), callers AS (
    SELECT country_prefix, ms - ms % 300000 + 300000 AS window_end, from_address, count(*) AS calls
    FROM intl GROUP BY ALL
), ranked AS (
    SELECT c.*, a.alert_calls,
           row_number() OVER (PARTITION BY c.country_prefix, c.window_end
                              ORDER BY c.calls DESC, c.from_address ASC) AS rank
    FROM callers c JOIN alerts a USING (country_prefix, window_end)
)
SELECT country_prefix, window_end, rank::INTEGER AS rank, from_address, calls,
       calls::DOUBLE / alert_calls AS share
FROM ranked WHERE rank <= 5
