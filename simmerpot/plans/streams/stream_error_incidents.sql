WITH errors AS (
    SELECT
        site,
        fetched_at,
        epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER in_order > 1800000000 AS opens
    FROM timed_updates
    WHERE cook_minutes IS NULL AND is_deleted IS NOT true AND fetched_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY site ORDER BY fetched_at)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY site ORDER BY fetched_at) AS incident
    FROM errors
)
SELECT
    site,
    min(fetched_at) AS first_error_at,
    max(fetched_at) AS last_error_at,
    count(*) AS error_count
FROM numbered
GROUP BY site, incident
