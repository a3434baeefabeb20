WITH typed AS (
    SELECT
        difficulty,
        CASE WHEN json_type(line_text, '$.recipeCategory') = 'VARCHAR' THEN recipe_category END
            AS category,
        CAST(line_text -> '$.sponsored' AS VARCHAR) = 'true' AS is_sponsored,
        CASE WHEN json_type(line_text, '$.rating.stars') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(line_text ->> '$.rating.stars' AS DOUBLE) END AS stars,
        CASE WHEN stars IS NOT NULL AND json_type(line_text, '$.rating.votes') = 'UBIGINT'
            THEN nullif(try_cast(line_text ->> '$.rating.votes' AS BIGINT), 0) END AS votes,
        list_distinct([
            element ->> '$' FOR element IN json_extract(line_text, '$.keywords[*]')
            IF json_type(element) = 'VARCHAR'
        ]) AS keywords
    FROM timed_json
),
keyword_counts AS (
    SELECT category, difficulty, keyword, count(*) AS uses
    FROM (SELECT category, difficulty, unnest(keywords) AS keyword FROM typed)
    GROUP BY ALL
)
SELECT
    category,
    difficulty,
    count(*) AS recipe_count,
    count(*) FILTER (is_sponsored) AS sponsored_count,
    count(votes) AS rated_count,
    CAST(coalesce(sum(votes), 0) AS BIGINT) AS vote_count,
    sum(stars * votes) / sum(votes) AS avg_stars,
    (
        SELECT first(keyword ORDER BY uses DESC, keyword) FROM keyword_counts AS own
        WHERE own.category IS NOT DISTINCT FROM typed.category AND own.difficulty = typed.difficulty
    ) AS top_keyword
FROM typed
GROUP BY category, difficulty
