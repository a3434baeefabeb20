SELECT recipe_id, name, url, ingredients
FROM recipes
WHERE recipe_id IN (
    SELECT recipe_id FROM ingredient_lines WHERE contains(lower(ingredient_line), 'beef')
)
