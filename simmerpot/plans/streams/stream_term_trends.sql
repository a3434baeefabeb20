WITH uses AS (
    SELECT fetched_at, term_id, total, unnest(range(7)) AS days_back
    FROM timed_updates JOIN searchable_terms ON contains(lower(ingredients), phrase)
    WHERE is_deleted IS NOT true AND fetched_at IS NOT NULL
)
SELECT
    (date_trunc('day', fetched_at AT TIME ZONE 'UTC') - INTERVAL (days_back) DAYS)
        AT TIME ZONE 'UTC' AS window_start,
    term_id,
    count(*) AS update_count,
    floor(100 * sum(total) / count(total) + 0.5) / 100 AS avg_total_cooking_time
FROM uses
GROUP BY window_start, term_id
