-- Window end of every spike alert as America/Regina wall-clock time.
WITH alerts AS (
    SELECT * FROM (
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM call_messages
), calls AS (
    SELECT "timestamp", json_extract_string(j, '$.from_address') AS from_address
    FROM (SELECT "timestamp", TRY(CAST(TRY(decode(value)) AS JSON)) AS j FROM records)
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
), intl AS (
    SELECT substr(from_address, 1, 4) AS country_prefix, (epoch_us("timestamp") // 1000) AS ms
    FROM calls WHERE from_address LIKE '+%' AND from_address NOT LIKE '+1%'
), counts AS (
    SELECT country_prefix, ms - ms % 300000 + 300000 AS window_end, count(*) AS calls
    FROM intl GROUP BY ALL
), framed AS (
    SELECT *,
        count(*) OVER w AS n,
        sum(calls) OVER w AS s,
        sum(calls * calls) OVER w AS q,
        coalesce(lag(calls) OVER (PARTITION BY country_prefix ORDER BY window_end), 0) AS prev_calls
    FROM counts
    WINDOW w AS (PARTITION BY country_prefix ORDER BY window_end ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
), scored AS (
    SELECT *, s::DOUBLE / n AS rolling_average FROM framed
), dev AS (
    SELECT *, CASE WHEN n >= 2 THEN sqrt(greatest(0.0, q::DOUBLE / n - rolling_average * rolling_average))
                   ELSE 0.0 END AS rolling_deviation
    FROM scored
)
SELECT country_prefix, calls, prev_calls, rolling_average, rolling_deviation,
       3.0 * rolling_deviation AS threshold,
       rolling_average + 3.0 * rolling_deviation AS upper_bound,
       calls > rolling_average + 3.0 * rolling_deviation AND calls > 10 AS is_anomaly,
       window_end AS "timestamp"
FROM dev
    ) WHERE is_anomaly
)
SELECT country_prefix, "timestamp",
       strftime(timezone('America/Regina', make_timestamp("timestamp" * 1000)::TIMESTAMPTZ), '%Y-%m-%d %H:%M:%S.%g') AS local_time
FROM alerts
