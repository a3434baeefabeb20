SELECT url, recipe_id, update_id, name, total AS total_cook_time, difficulty
FROM (
    SELECT * FROM newest_fetches WHERE is_deleted IS NOT true
    UNION ALL
    SELECT * FROM exported_pages ANTI JOIN newest_fetches USING (url)
)
