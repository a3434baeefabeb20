SELECT recipe_id, total AS total_cook_time, difficulty FROM timed_recipes
