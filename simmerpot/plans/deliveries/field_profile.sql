WITH fields AS (
    SELECT unnest([
        'site', 'name', 'ingredients', 'url', 'image', 'cooktime', 'recipeyield', 'datepublished',
        'preptime', 'description'
    ]) AS field_name
),
cells AS (
    SELECT * FROM recipes
    UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS(* EXCLUDE recipe_id)))
)
SELECT
    field_name,
    count(recipe_id) AS row_count,
    count(recipe_id) - count(text) AS null_count,
    count(*) FILTER (regexp_full_match(text, '[ \t\r\n]*')) AS blank_count,
    count(DISTINCT text) AS distinct_count,
    CAST(max(length(text)) AS INTEGER) AS max_length
FROM fields LEFT JOIN cells USING (field_name)
GROUP BY field_name
