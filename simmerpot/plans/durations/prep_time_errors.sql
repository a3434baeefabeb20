SELECT name, preptime, 'ERROR' AS transform_status, 0 AS minutes
FROM timed_recipes
WHERE prep_minutes IS NULL
