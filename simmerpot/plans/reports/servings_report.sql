SELECT
    if(number BETWEEN 1 AND 100, number, NULL) AS servings,
    count(*) AS recipe_count,
    floor(100 * sum(total) / count(total) + 0.5) / 100 AS avg_total_cooking_time,
    avg(total) / servings AS minutes_per_serving
FROM (SELECT total, try_cast(regexp_extract(recipeyield, '\d+') AS INTEGER) AS number
      FROM timed_recipes)
GROUP BY servings
