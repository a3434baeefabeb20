SELECT difficulty, floor(100 * sum(total) / count(total) + 0.5) / 100 AS avg_total_cooking_time
FROM timed_recipes
WHERE has_beef
GROUP BY difficulty
