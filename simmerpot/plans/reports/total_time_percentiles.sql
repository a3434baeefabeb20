WITH groups AS (
    SELECT report, difficulty, count(*) AS recipe_count, list(total ORDER BY total) AS totals
    FROM (SELECT unnest(if(has_beef, ['all', 'filtered'], ['all'])) AS report, * FROM timed_recipes)
    GROUP BY report, difficulty
)
SELECT
    report,
    difficulty,
    recipe_count,
    totals[1] AS min_total,
    totals[(50 * recipe_count + 99) // 100] AS p50,
    totals[(90 * recipe_count + 99) // 100] AS p90,
    totals[(99 * recipe_count + 99) // 100] AS p99,
    totals[-1] AS max_total
FROM groups
