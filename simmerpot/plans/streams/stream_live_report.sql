SELECT
    difficulty,
    count(*) AS page_count,
    count(*) FILTER (has_beef) AS match_count,
    floor(100 * sum(total) / count(total) + 0.5) / 100 AS avg_total_cooking_time
FROM newest_fetches
WHERE is_deleted IS NOT true
GROUP BY difficulty
