SELECT
    site,
    count(*) AS recipe_count,
    count(*) - count(cook_minutes) AS cook_error_count,
    count(*) - count(prep_minutes) AS prep_error_count,
    (count(*) - count(sound)) / count(*) AS error_share,
    floor(100 * sum(total) / count(total) + 0.5) / 100 AS avg_total_all,
    floor(100 * sum(sound) / count(sound) + 0.5) / 100 AS avg_total_valid
FROM (SELECT *, cook_minutes + prep_minutes AS sound FROM timed_recipes)
GROUP BY site
