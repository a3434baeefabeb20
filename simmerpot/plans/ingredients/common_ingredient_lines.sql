WITH counted AS (
    SELECT
        difficulty,
        trim(lower(ingredient_line), E' \t\r') AS line,
        count(DISTINCT recipe_id) AS recipe_count
    FROM timed_recipes JOIN ingredient_lines USING (recipe_id)
    WHERE line <> ''
    GROUP BY difficulty, line
)
SELECT
    difficulty,
    CAST(row_number() OVER (PARTITION BY difficulty ORDER BY recipe_count DESC, line) AS INTEGER)
        AS line_rank,
    line AS ingredient_line,
    recipe_count
FROM counted
QUALIFY line_rank <= 50
