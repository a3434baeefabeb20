WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY line_text ORDER BY landed_at, line_id) AS delivery
    FROM json_lines
)
SELECT
    file_name,
    min(landed_at) AS landed_at,
    count(*) AS line_count,
    count(*) FILTER (is_blank) AS blank_count,
    count(*) FILTER (NOT is_blank AND NOT is_object) AS malformed_count,
    count(*) FILTER (is_object) AS recipe_count,
    count(*) FILTER (is_object AND cook_minutes IS NULL) AS cook_error_count,
    count(*) FILTER (is_object AND delivery > 1) AS repeated_count
FROM numbered LEFT JOIN (SELECT line_id, cook_minutes FROM timed_json) USING (line_id)
GROUP BY file_name
