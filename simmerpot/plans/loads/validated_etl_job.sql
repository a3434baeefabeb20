WITH checked AS (
    SELECT
        CASE
            WHEN regexp_full_match(coalesce(name, ''), '[ \t\r\n]*') THEN 'no_name'
            WHEN regexp_full_match(coalesce(ingredients, ''), '[ \t\r\n]*') THEN 'no_ingredients'
            WHEN cook_minutes IS NULL THEN 'bad_cook_time'
            WHEN prep_minutes IS NULL THEN 'bad_prep_time'
            ELSE difficulty
        END AS outcome,
        if(outcome = difficulty, total, NULL) AS kept
    FROM timed_json
    UNION ALL
    SELECT 'malformed', NULL FROM json_lines WHERE NOT is_blank AND NOT is_object
)
SELECT
    outcome,
    count(*) AS line_count,
    floor(100 * sum(kept) / count(kept) + 0.5) / 100 AS avg_total_cooking_time
FROM checked
GROUP BY outcome
