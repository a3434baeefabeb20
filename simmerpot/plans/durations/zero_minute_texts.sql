SELECT
    raw_text,
    if(parsed IS NULL, 'ERROR', 'SUCCESS') AS transform_status,
    count(*) AS use_count
FROM duration_fields
WHERE coalesce(parsed, 0) = 0
GROUP BY ALL
