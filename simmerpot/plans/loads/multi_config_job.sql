WITH configs AS (
    SELECT
        config_id,
        CASE WHEN json_type(document, '$.filter_ingredients') = 'VARCHAR'
            THEN document ->> '$.filter_ingredients' END AS term
    FROM (SELECT *, if(json_valid(config_text), config_text, NULL) AS document FROM filter_configs)
),
matches AS (
    SELECT DISTINCT config_id, recipe_id
    FROM (SELECT config_id, lower(term) AS phrase FROM configs)
    JOIN (SELECT recipe_id, lower(ingredient_line) AS line FROM ingredient_lines)
        ON contains(line, phrase)
)
SELECT
    config_id,
    coalesce(difficulty, 'none') AS difficulty,
    CASE WHEN term IS NULL THEN 'invalid' WHEN count(total) = 0 THEN 'no_match' ELSE 'ok' END
        AS config_status,
    term,
    count(total) AS recipe_count,
    floor(100 * sum(total) / count(total) + 0.5) / 100 AS avg_total_cooking_time
FROM configs LEFT JOIN matches USING (config_id) LEFT JOIN timed_recipes USING (recipe_id)
GROUP BY config_id, timed_recipes.difficulty, term
