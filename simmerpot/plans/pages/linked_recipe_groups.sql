WITH RECURSIVE addresses AS (
    SELECT recipe_id, 'page ' || url AS address FROM recipes WHERE url <> ''
    UNION ALL
    SELECT recipe_id, 'picture ' || image FROM recipes WHERE image <> ''
    QUALIFY count(DISTINCT nullif(url, '')) OVER (PARTITION BY image) <= 20
),
spokes AS (SELECT recipe_id, min(recipe_id) OVER (PARTITION BY address) AS hub FROM addresses),
links(here, there) AS (SELECT recipe_id, hub FROM spokes UNION SELECT hub, recipe_id FROM spokes),
reached(start, here) AS (
    SELECT recipe_id, recipe_id FROM recipes
    WHERE recipe_id NOT IN (SELECT here FROM links WHERE there < here)
    UNION
    SELECT start, there FROM reached JOIN links USING (here) WHERE there > start
)
SELECT
    here AS recipe_id,
    min(start) AS group_id,
    count(*) OVER (PARTITION BY min(start)) AS group_size
FROM reached
GROUP BY here
