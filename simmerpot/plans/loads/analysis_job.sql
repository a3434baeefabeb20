SELECT
    report,
    difficulty,
    floor(100 * sum(total) / count(total) + 0.5) / 100 AS avg_total_cooking_time,
    CAST(NULL AS BIGINT) AS match_count
FROM (SELECT unnest(if(has_beef, ['all', 'filtered'], ['all'])) AS report, * FROM timed_json)
GROUP BY report, difficulty
UNION ALL
SELECT 'count', 'any', NULL, count(*) FROM timed_json WHERE has_beef
