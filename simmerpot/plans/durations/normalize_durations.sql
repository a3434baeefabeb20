SELECT
    recipe_id,
    field_name,
    if(parsed IS NULL, 'ERROR', 'SUCCESS') AS transform_status,
    coalesce(parsed, 0) AS minutes
FROM duration_fields
