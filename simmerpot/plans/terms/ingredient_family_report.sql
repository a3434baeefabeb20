WITH RECURSIVE above(member_id, term_id) AS (
    SELECT term_id, term_id FROM ingredient_terms
    UNION
    SELECT member_id, parent_id FROM above JOIN ingredient_terms USING (term_id)
),
family_uses AS (
    SELECT DISTINCT above.term_id, recipe_id
    FROM above JOIN term_uses ON term_uses.term_id = member_id
)
SELECT
    term_id,
    difficulty,
    term,
    count(*) AS recipe_count,
    floor(100 * sum(total) / count(total) + 0.5) / 100 AS avg_total_cooking_time
FROM family_uses JOIN timed_recipes USING (recipe_id) JOIN ingredient_terms USING (term_id)
GROUP BY term_id, difficulty, term
