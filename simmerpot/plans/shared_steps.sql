-- Named steps that the cross-check of any query may use. DuckDB runs only those that it needs.
WITH json_lines AS (
    SELECT
        *,
        trim(line_text, E' \t\r\n') = '' AS is_blank,
        CASE WHEN json_valid(line_text) THEN json_type(line_text) = 'OBJECT' ELSE false END
            AS is_object
    FROM recipe_jsonl
),
json_recipes AS (
    SELECT
        * EXCLUDE (document),
        document ->> '$.name' AS name,
        document ->> '$.ingredients' AS ingredients,
        document ->> '$.url' AS url,
        document ->> '$.image' AS image,
        document ->> '$.cookTime' AS cooktime,
        document ->> '$.recipeYield' AS recipeyield,
        document ->> '$.datePublished' AS datepublished,
        document ->> '$.prepTime' AS preptime,
        document ->> '$.description' AS description,
        document ->> '$.recipeCategory' AS recipe_category
    FROM (SELECT *, CASE WHEN is_object THEN line_text END AS document FROM json_lines)
    WHERE is_object
),
all_records AS NOT MATERIALIZED (
    SELECT 'export' AS origin, * FROM recipes
    UNION ALL BY NAME
    SELECT DISTINCT 'feed' AS origin, * FROM recipe_updates
    UNION ALL BY NAME
    SELECT 'files' AS origin, * FROM json_recipes
),
duration_forms(pattern) AS (
    VALUES
        (replace(
            '^([+-]?)P(?:NY)?(?:NM)?(?:NW)?(?:ND)?(?:T(?:NH)?(?:NM)?(?:NS)?)?\n?\z',
            'N', '(\d+(?:[.,]\d+)?)'
        )),
        ('^([+-]?)P(\d{4})-?(\d\d)-?()(\d\d)T(\d\d):?(\d\d):?(\d\d)\z')
),
duration_texts AS (
    SELECT unnest([cooktime, preptime]) AS text FROM all_records
    UNION
    -- The tidied spellings, which the repair of durations tries.
    SELECT translate(trim(unnest([cooktime, preptime]), E' \t\r\n'), 'pymwdths', 'PYMWDTHS')
    FROM recipes
),
duration_parts AS (
    SELECT
        text,
        if(starts_with(text, '-'), -1, 1) AS sign,
        regexp_extract(text, pattern, 2) || regexp_extract(text, pattern, 3) AS years_and_months,
        [
            CAST(try_cast('0' || replace(part, ',', '.') AS DECIMAL(20, 6)) * 1000000 AS HUGEINT)
            FOR part IN [
                regexp_extract(text, pattern, 4), regexp_extract(text, pattern, 5),
                regexp_extract(text, pattern, 6), regexp_extract(text, pattern, 7),
                regexp_extract(text, pattern, 8)
            ]
        ] AS millionths
    FROM duration_texts
    JOIN duration_forms ON regexp_matches(text, pattern)
    WHERE NOT regexp_full_match(text, '[+-]?P\n?')
),
durations AS (
    SELECT
        text,
        (millionths[1] * 604800 + millionths[2] * 86400 + millionths[3] * 3600
            + millionths[4] * 60 + millionths[5]) * sign AS micros,
        (micros % 86400000000 + 86400000000) % 86400000000 // 1000000 AS seconds_of_day,
        CAST(seconds_of_day // 60 AS INTEGER) AS minutes,
        CASE WHEN micros >= 0 AND NOT regexp_matches(years_and_months, '[1-9]')
            THEN try_cast(micros // 60000000 AS INTEGER) END AS elapsed
    FROM duration_parts
),
timed_records AS NOT MATERIALIZED (
    SELECT
        all_records.*,
        cook.minutes AS cook_minutes,
        prep.minutes AS prep_minutes,
        cook.elapsed AS cook_elapsed,
        prep.elapsed AS prep_elapsed,
        coalesce(cook.minutes, 0) + coalesce(prep.minutes, 0) AS total,
        CASE WHEN total < 30 THEN 'easy' WHEN total <= 60 THEN 'medium' ELSE 'hard' END
            AS difficulty,
        CAST(coalesce(cook.elapsed, 0) AS BIGINT) + coalesce(prep.elapsed, 0) AS elapsed_total,
        CASE WHEN elapsed_total < 30 THEN 'easy' WHEN elapsed_total <= 60 THEN 'medium'
            ELSE 'hard' END AS elapsed_difficulty,
        coalesce(contains(lower(ingredients), 'beef'), false) AS has_beef,
        CASE WHEN regexp_full_match(datepublished, '\d{4}-\d\d-\d\d')
            AND try_cast(datepublished AS DATE) IS NOT NULL
            THEN datepublished[1:4] ELSE 'unknown' END AS published_year
    FROM all_records
    LEFT JOIN durations AS cook ON cook.text = cooktime
    LEFT JOIN durations AS prep ON prep.text = preptime
),
timed_recipes AS (SELECT * FROM timed_records WHERE origin = 'export'),
timed_updates AS (SELECT * FROM timed_records WHERE origin = 'feed'),
timed_json AS (SELECT * FROM timed_records WHERE origin = 'files'),
page_fetches AS (SELECT * FROM timed_updates WHERE url <> '' AND fetched_at IS NOT NULL),
newest_fetches AS (
    SELECT * FROM page_fetches
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, update_id DESC) = 1
),
exported_pages AS (
    SELECT * FROM timed_recipes WHERE url <> ''
    QUALIFY recipe_id = max(recipe_id) OVER (PARTITION BY url)
),
duration_fields AS (
    SELECT recipe_id, site, name, 'cooktime' AS field_name, cooktime AS raw_text,
        cook_minutes AS parsed
    FROM timed_recipes
    UNION ALL
    SELECT recipe_id, site, name, 'preptime', preptime, prep_minutes FROM timed_recipes
),
failed_fields AS (
    SELECT
        recipe_id,
        field_name,
        translate(
            trim(raw_text, E' \t\r\n'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) AS text
    FROM duration_fields
    WHERE parsed IS NULL
),
tried_repairs AS (
    SELECT
        *,
        [try_cast(digits AS INTEGER) FOR digits IN regexp_extract_all(text, '\d+')] AS numbers,
        regexp_replace(
            regexp_replace(text, '^\d{1,4} *(HOURS|HOUR|HRS|HR|H) *', 'h'),
            '\d{1,4} *(MINUTES|MINUTE|MINS|MIN|M)$', 'm'
        ) AS units
    FROM failed_fields LEFT JOIN durations USING (text)
),
repairs AS (
    SELECT
        recipe_id,
        field_name,
        CASE
            WHEN elapsed IS NOT NULL THEN 'iso'
            WHEN units IN ('h', 'm', 'hm') THEN 'words'
            WHEN regexp_full_match(text, '\d{1,4}:[0-5]\d') THEN 'clock'
            ELSE 'none'
        END AS repair_rule,
        CASE
            WHEN repair_rule IN ('iso', 'none') THEN elapsed
            WHEN units = 'm' THEN numbers[1]
            ELSE numbers[1] * 60 + coalesce(numbers[2], 0)
        END AS repaired_minutes
    FROM tried_repairs
),
ingredient_lines AS (
    SELECT
        recipe_id,
        CAST(generate_subscripts(string_split(ingredients, E'\n'), 1) AS INTEGER) AS line_pos,
        unnest(string_split(ingredients, E'\n')) AS ingredient_line
    FROM recipes
),
searchable_terms AS (
    SELECT term_id, lower(term) AS phrase FROM ingredient_terms
    WHERE term <> '' AND NOT contains(term, E'\n')
),
term_uses AS (
    SELECT recipe_id, term_id
    FROM (SELECT recipe_id, lower(ingredients) AS text FROM recipes)
    JOIN searchable_terms ON contains(text, phrase)
)
