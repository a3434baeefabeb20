SELECT
    field_name,
    regexp_replace(raw_text, '\d+', '9', 'g') AS shape,
    count(*) AS error_count,
    count(DISTINCT site) AS site_count,
    min(raw_text) AS example_text
FROM duration_fields
WHERE parsed IS NULL
GROUP BY field_name, shape
