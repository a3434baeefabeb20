SELECT
    difficulty AS reported_difficulty,
    elapsed_difficulty,
    count(*) AS recipe_count,
    count(*) FILTER (total <> elapsed_total) AS changed_count,
    CAST(sum(total) AS BIGINT) AS reported_minutes,
    CAST(sum(elapsed_total) AS BIGINT) AS elapsed_minutes
FROM timed_recipes
GROUP BY difficulty, elapsed_difficulty
