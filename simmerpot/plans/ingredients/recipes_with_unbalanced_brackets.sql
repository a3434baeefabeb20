WITH brackets AS (
    SELECT recipe_id, line_pos, generate_subscripts(found, 1) AS place, unnest(found) AS bracket
    FROM (SELECT *, regexp_extract_all(ingredient_line, '[()]') AS found FROM ingredient_lines)
),
unbalanced AS (
    SELECT recipe_id
    FROM brackets
    WINDOW line AS (PARTITION BY recipe_id, line_pos)
    QUALIFY sum(if(bracket = '(', 1, -1)) OVER (line ORDER BY place) < 0
        OR sum(if(bracket = '(', 1, -1)) OVER line <> 0
)
SELECT recipe_id, name FROM recipes SEMI JOIN unbalanced USING (recipe_id)
