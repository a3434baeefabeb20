WITH RECURSIVE threshold AS (SELECT greatest(50, count(*) / 100) AS needed FROM recipes),
set_uses(members, recipe_id) AS (
    SELECT CAST([] AS BIGINT[]), recipe_id FROM recipes
    UNION ALL
    SELECT list_append(members, term_id), recipe_id
    FROM set_uses JOIN term_uses USING (recipe_id)
    WHERE len(members) = 0 OR term_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, term_id) >= (SELECT needed FROM threshold)
)
SELECT
    array_to_string(members, ',') AS term_ids,
    CAST(len(members) AS INTEGER) AS set_size,
    count(*) AS recipe_count
FROM set_uses
WHERE len(members) > 0
GROUP BY members
