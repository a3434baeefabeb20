SELECT
    recipe_id,
    name,
    CAST(len(string_split(ingredients, E'\n')) AS INTEGER) AS ingredient_count,
    if(cook_minutes IS NULL, 'ERROR', 'SUCCESS') AS cook_status,
    coalesce(cook_minutes, 0) AS cook_minutes,
    if(prep_minutes IS NULL, 'ERROR', 'SUCCESS') AS prep_status,
    coalesce(prep_minutes, 0) AS prep_minutes,
    total AS total_cook_time
FROM timed_recipes
