WITH distinct_lines AS (
    SELECT lower(ingredient_line) AS line, list(recipe_id) AS users
    FROM ingredient_lines
    GROUP BY line
),
occurrences AS (
    SELECT
        term_id,
        unnest(users) AS recipe_id,
        len([
            place FOR place IN generate_series(1, length(line))
            IF substr(line, place, length(phrase)) = phrase AND NOT regexp_matches(
                substr(' ' || line, place, 1) || substr(line, place + length(phrase), 1),
                '[\pL\pM\p{Nd}]'
            )
        ]) > 0 AS is_whole
    FROM distinct_lines JOIN searchable_terms ON contains(line, phrase)
)
SELECT
    term_id,
    term,
    count(DISTINCT recipe_id) AS match_count,
    count(DISTINCT recipe_id) FILTER (is_whole) AS whole_word_count,
    match_count - whole_word_count AS inside_only_count
FROM ingredient_terms LEFT JOIN occurrences USING (term_id)
GROUP BY term_id, term
