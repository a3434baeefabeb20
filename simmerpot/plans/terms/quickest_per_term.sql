SELECT
    term_id,
    CAST(row_number() OVER (PARTITION BY term_id ORDER BY elapsed_total, recipe_id) AS INTEGER)
        AS quick_rank,
    recipe_id,
    name,
    elapsed_total AS total_minutes
FROM timed_recipes JOIN term_uses USING (recipe_id)
WHERE cook_elapsed IS NOT NULL AND prep_elapsed IS NOT NULL AND elapsed_total > 0
QUALIFY quick_rank <= 5
