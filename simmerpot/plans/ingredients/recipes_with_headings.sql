SELECT recipe_id, name
FROM recipes
WHERE recipe_id IN (
    SELECT recipe_id FROM ingredient_lines WHERE regexp_matches(ingredient_line, ':[ \t\r]*\z')
)
