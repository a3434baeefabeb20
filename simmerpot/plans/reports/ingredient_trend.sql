WITH dated AS (
    SELECT datepublished[1:7] AS published_month, if(has_beef, total, NULL) AS beef_total
    FROM timed_recipes
    WHERE published_year <> 'unknown'
),
months AS (
    SELECT
        published_month,
        count(*) AS recipe_count,
        count(beef_total) AS match_count,
        floor(100 * sum(beef_total) / count(beef_total) + 0.5) / 100 AS avg_total_cooking_time
    FROM dated
    GROUP BY published_month
)
SELECT *, sum(match_count) OVER twelve / sum(recipe_count) OVER twelve AS trailing_share
FROM months
WINDOW twelve AS (
    ORDER BY CAST(published_month || '-01' AS DATE) RANGE INTERVAL 11 MONTHS PRECEDING
)
