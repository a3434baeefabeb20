SELECT
    recipe_id,
    if(cook_elapsed IS NULL, 'ERROR', 'SUCCESS') AS cook_status,
    coalesce(cook_elapsed, 0) AS cook_minutes,
    if(prep_elapsed IS NULL, 'ERROR', 'SUCCESS') AS prep_status,
    coalesce(prep_elapsed, 0) AS prep_minutes,
    elapsed_total AS total_minutes,
    elapsed_difficulty AS difficulty
FROM timed_recipes
