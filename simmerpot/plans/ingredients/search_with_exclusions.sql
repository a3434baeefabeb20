SELECT recipe_id, name, total AS total_cook_time
FROM timed_recipes
WHERE has_beef
    AND contains(lower(ingredients), 'onion')
    AND NOT regexp_matches(lower(ingredients), 'peanut|milk|wine')
    AND total <= 60
