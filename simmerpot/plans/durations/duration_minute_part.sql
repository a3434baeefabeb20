SELECT
    recipe_id,
    if(seconds_of_day IS NULL, 'ERROR', 'SUCCESS') AS transform_status,
    coalesce(seconds_of_day % 3600 / 60, 0) AS minute_part
FROM recipes LEFT JOIN durations ON text = cooktime
