WITH timed AS (
    SELECT recipe_id, site, elapsed_total AS total_minutes
    FROM timed_recipes
    WHERE cook_elapsed IS NOT NULL AND prep_elapsed IS NOT NULL
),
quartiles AS (
    SELECT
        site,
        list(total_minutes ORDER BY total_minutes)[(count(*) + 3) // 4] AS q1,
        list(total_minutes ORDER BY total_minutes)[(3 * count(*) + 3) // 4] AS q3
    FROM timed
    GROUP BY site
    HAVING count(*) >= 20
)
SELECT timed.*, q1, q3
FROM timed JOIN quartiles ON timed.site IS NOT DISTINCT FROM quartiles.site
WHERE total_minutes > q3 + 3 * (q3 - q1)
