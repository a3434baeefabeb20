SELECT
    CAST(start AS INTEGER) AS bucket_start,
    count(total) AS recipe_count,
    count(total) - count(cook_minutes + prep_minutes) AS error_count,
    sum(count(total)) OVER (ORDER BY start) / sum(count(total)) OVER () AS cumulative_share
FROM (SELECT unnest(generate_series(0, max(total), 5)) AS start FROM timed_recipes)
LEFT JOIN timed_recipes ON total // 5 * 5 = start
GROUP BY start
