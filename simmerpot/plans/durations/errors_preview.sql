SELECT
    CAST(row_number() OVER (ORDER BY name NULLS LAST, cooktime NULLS LAST, recipe_id) AS INTEGER)
        AS preview_rank,
    recipe_id,
    name,
    cooktime
FROM timed_recipes
WHERE cook_minutes IS NULL
QUALIFY preview_rank <= 100
