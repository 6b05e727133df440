-- Exchanges per UTC hour and outcome, with the outcome's share of the hour.
WITH classified AS (
    SELECT date_trunc('hour', sent_at) AS hour,
           CASE WHEN status = 200 THEN 'ok'
                WHEN status BETWEEN 400 AND 499 THEN 'client_error'
                WHEN status BETWEEN 500 AND 599 THEN 'server_error'
                WHEN status IS NULL AND error = 'timeout' THEN 'timeout'
                WHEN status IS NULL THEN 'connection_error'
                ELSE 'other' END AS outcome
    FROM entity_exchanges
), counted AS (
    SELECT hour, outcome, count(*) AS exchanges FROM classified GROUP BY ALL
)
SELECT hour, outcome, exchanges, exchanges / sum(exchanges) OVER (PARTITION BY hour) AS share FROM counted
