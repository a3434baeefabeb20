SELECT recipe_id, 'total_cook_time' AS field_name, CAST(total AS DOUBLE) AS field_value
FROM timed_recipes
WHERE total > 20
UNION ALL
SELECT recipe_id, 'recipeyield', try_cast(number AS DOUBLE) AS field_value
FROM (SELECT recipe_id, trim(recipeyield, E' \t\r\n\f' || chr(11)) AS number FROM recipes)
WHERE regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    AND isfinite(field_value)
    AND field_value > 20
