WITH stripped AS (
    SELECT recipe_id, line_pos, trim(ingredient_line, E' \t\r') AS line FROM ingredient_lines
),
measured AS (
    SELECT
        *,
        -- All of these are starts of one line, so the greatest is the longest.
        greatest(
            regexp_extract(line, '^\d+'),
            regexp_extract(line, '^\d+[.,]\d+'),
            regexp_extract(line, '^(\d+ )?\d+/\d+'),
            regexp_extract(line, '^(\d+ ?)?[¼½¾]'),
            regexp_extract(line, '^\d+-\d+')
        ) AS quantity,
        [CAST(digits AS DOUBLE) FOR digits IN regexp_extract_all(quantity, '\d+')] AS numbers
    FROM stripped
    WHERE line <> ''
)
SELECT
    recipe_id,
    line_pos,
    CASE
        WHEN quantity LIKE '%¼' THEN coalesce(numbers[1], 0) + 0.25
        WHEN quantity LIKE '%½' THEN coalesce(numbers[1], 0) + 0.5
        WHEN quantity LIKE '%¾' THEN coalesce(numbers[1], 0) + 0.75
        WHEN quantity LIKE '% %/%' THEN numbers[1] + numbers[2] / nullif(numbers[3], 0)
        WHEN quantity LIKE '%/%' THEN numbers[1] / nullif(numbers[2], 0)
        WHEN quantity LIKE '%-%' THEN (numbers[1] + numbers[2]) / 2
        ELSE try_cast(replace(quantity, ',', '.') AS DOUBLE)
    END AS amount,
    ltrim(substr(line, length(quantity) + 1), ' ') AS rest_text
FROM measured
