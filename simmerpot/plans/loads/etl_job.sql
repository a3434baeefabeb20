SELECT
    report,
    difficulty,
    floor(100 * sum(total) / count(total) + 0.5) / 100 AS avg_total_cooking_time
FROM (SELECT unnest(if(has_beef, ['all', 'filtered'], ['all'])) AS report, * FROM timed_json)
GROUP BY report, difficulty
