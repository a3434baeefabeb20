SELECT recipe_id, line_pos, ingredient_line FROM ingredient_lines
