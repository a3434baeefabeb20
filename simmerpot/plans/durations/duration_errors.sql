SELECT recipe_id, field_name, name, raw_text, 'ERROR' AS transform_status, 0 AS minutes
FROM duration_fields
WHERE parsed IS NULL
