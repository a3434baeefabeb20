WITH marked AS (
    SELECT
        difficulty,
        CASE WHEN coalesce(url, '') = '' OR recipe_id = max(recipe_id) OVER (PARTITION BY url)
            THEN total END AS kept
    FROM timed_recipes
)
SELECT
    difficulty,
    count(kept) AS page_count,
    count(*) - count(kept) AS dropped_count,
    floor(100 * sum(kept) / count(kept) + 0.5) / 100 AS avg_total_cooking_time
FROM marked
GROUP BY difficulty
