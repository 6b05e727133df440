-- Variant detector: sample deviation of the last 12 residuals from the rolling mean.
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
), avgd AS (
    SELECT *, sum(calls) OVER w / count(*) OVER w AS rolling_average
    FROM counts
    WINDOW w AS (PARTITION BY country_prefix ORDER BY window_end ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
), resid AS (
    SELECT *, calls - rolling_average AS residual FROM avgd
), dev AS (
    SELECT *, stddev_samp(residual) OVER (PARTITION BY country_prefix ORDER BY window_end
                                          ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS rolling_deviation
    FROM resid
)
SELECT country_prefix, window_end AS "timestamp", calls, rolling_average, residual, rolling_deviation,
       3.0 * rolling_deviation AS threshold, rolling_average + 3.0 * rolling_deviation AS upper_bound
FROM dev
WHERE rolling_deviation IS NOT NULL AND calls > rolling_average + 3.0 * rolling_deviation AND calls > 10
