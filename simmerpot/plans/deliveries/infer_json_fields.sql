WITH fields AS (
    SELECT line_id, file_name, landed_at, field.key AS field_name, field.type AS kind
    FROM json_lines, json_each(CASE WHEN is_object THEN line_text END) AS field
    QUALIFY field.id = max(field.id) OVER (PARTITION BY line_id, field.key)
)
SELECT
    field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(kind)
        ELSE 'number'
    END AS json_type,
    count(*) AS line_count,
    count(DISTINCT file_name) AS file_count,
    min(landed_at) AS first_landed_at,
    field_name IN (
        'name', 'ingredients', 'url', 'image', 'cookTime', 'recipeYield', 'datePublished',
        'prepTime', 'description'
    ) AS is_declared
FROM fields
GROUP BY ALL
