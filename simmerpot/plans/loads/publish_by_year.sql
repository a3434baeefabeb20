SELECT
    published_year,
    difficulty,
    count(*) AS recipe_count,
    floor(100 * sum(total) / count(total) + 0.5) / 100 AS avg_total_cooking_time
FROM timed_recipes
GROUP BY published_year, difficulty
