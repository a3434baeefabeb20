WITH kept AS (
    SELECT url, fetched_at, if(is_deleted IS true, 'deleted', difficulty) AS page_state
    FROM page_fetches
    QUALIFY update_id = max(update_id) OVER (PARTITION BY url, fetched_at)
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY url ORDER BY fetched_at)
            - row_number() OVER (PARTITION BY url, page_state ORDER BY fetched_at) AS island
    FROM kept
)
SELECT
    url,
    min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY url ORDER BY min(fetched_at)) AS valid_to,
    page_state,
    count(*) AS update_count
FROM islands
GROUP BY url, page_state, island
