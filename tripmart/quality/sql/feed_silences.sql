SELECT
    vendorid, lag(received_at) OVER (PARTITION BY vendorid ORDER BY received_at) AS silent_from,
    received_at AS silent_until, (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM trip_feed
QUALIFY silent_seconds >= 3600
