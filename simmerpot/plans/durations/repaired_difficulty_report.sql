WITH mended AS (
    SELECT
        CAST(coalesce(cook_elapsed, cook.repaired_minutes) AS BIGINT)
            + coalesce(prep_elapsed, prep.repaired_minutes) AS minutes,
        cook_minutes IS NULL OR prep_minutes IS NULL AS had_error
    FROM timed_recipes
    LEFT JOIN (SELECT * FROM repairs WHERE field_name = 'cooktime') AS cook USING (recipe_id)
    LEFT JOIN (SELECT * FROM repairs WHERE field_name = 'preptime') AS prep USING (recipe_id)
)
SELECT
    CASE
        WHEN minutes IS NULL THEN 'unknown'
        WHEN minutes < 30 THEN 'easy'
        WHEN minutes <= 60 THEN 'medium'
        ELSE 'hard'
    END AS difficulty,
    count(*) AS recipe_count,
    count(minutes) FILTER (had_error) AS repaired_count,
    floor(100 * sum(minutes) / count(minutes) + 0.5) / 100 AS avg_total_cooking_time
FROM mended
GROUP BY difficulty
