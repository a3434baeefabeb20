SELECT update_id, url, fetched_at, name, total AS total_cook_time, difficulty
FROM timed_updates
WHERE has_beef AND is_deleted IS NOT true
