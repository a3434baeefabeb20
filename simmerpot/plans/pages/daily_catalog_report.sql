WITH versions AS (
    SELECT *, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetched_on
    FROM (SELECT * FROM page_fetches UNION ALL SELECT * FROM exported_pages)
),
daily_catalogs AS (
    SELECT report_date, is_deleted, difficulty, total
    FROM (SELECT DISTINCT fetched_on AS report_date FROM versions WHERE fetched_on IS NOT NULL)
    JOIN versions ON fetched_on IS NULL OR fetched_on <= report_date
    QUALIFY row_number() OVER (
        PARTITION BY report_date, url ORDER BY fetched_at DESC NULLS LAST, update_id DESC
    ) = 1
)
SELECT
    report_date,
    difficulty,
    count(*) AS page_count,
    floor(100 * sum(total) / count(total) + 0.5) / 100 AS avg_total_cooking_time
FROM daily_catalogs
WHERE is_deleted IS NOT true
GROUP BY report_date, difficulty
