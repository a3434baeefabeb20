SELECT name, cooktime, 'ERROR' AS transform_status, 0 AS minutes
FROM timed_recipes
WHERE cook_minutes IS NULL
