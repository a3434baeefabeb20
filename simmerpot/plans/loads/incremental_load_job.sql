WITH days AS (
    SELECT DISTINCT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS load_date FROM recipe_jsonl
),
loaded AS (SELECT *, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_on FROM timed_json)
SELECT
    load_date,
    difficulty,
    count(*) FILTER (landed_on = load_date) AS new_count,
    count(*) AS recipe_count,
    floor(100 * sum(total) / count(total) + 0.5) / 100 AS avg_total_cooking_time
FROM days JOIN loaded ON landed_on <= load_date
GROUP BY load_date, difficulty
