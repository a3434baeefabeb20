WITH updates AS (
    SELECT update_id, url, fetched_at, received_at, count(*) AS deliveries
    FROM recipe_updates
    GROUP BY ALL
),
compared AS (
    SELECT
        *,
        epoch_us(received_at) - epoch_us(fetched_at) AS delay_micros,
        EXISTS (
            SELECT * FROM updates AS other
            WHERE other.url = own.url AND own.url <> ''
                AND other.fetched_at > own.fetched_at AND other.received_at < own.received_at
        ) AS is_stale
    FROM updates AS own
)
SELECT
    CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date,
    CAST(sum(deliveries) AS BIGINT) AS delivery_count,
    count(*) AS update_count,
    count(*) FILTER (delay_micros > 3600000000) AS late_count,
    count(*) FILTER (is_stale) AS stale_count,
    CAST(floor(max(delay_micros) / 1000000) AS BIGINT) AS max_delay_seconds
FROM compared
GROUP BY fetch_date
