WITH compared AS (
    SELECT
        url,
        old.difficulty AS old_difficulty,
        if(new.is_deleted IS true, NULL, new.difficulty) AS new_difficulty,
        concat_ws(
            ',',
            if(old.cooktime IS DISTINCT FROM new.cooktime, 'cooktime', NULL),
            if(old.datepublished IS DISTINCT FROM new.datepublished, 'datepublished', NULL),
            if(old.description IS DISTINCT FROM new.description, 'description', NULL),
            if(old.image IS DISTINCT FROM new.image, 'image', NULL),
            if(old.ingredients IS DISTINCT FROM new.ingredients, 'ingredients', NULL),
            if(old.name IS DISTINCT FROM new.name, 'name', NULL),
            if(old.preptime IS DISTINCT FROM new.preptime, 'preptime', NULL),
            if(old.recipeyield IS DISTINCT FROM new.recipeyield, 'recipeyield', NULL)
        ) AS differing
    FROM newest_fetches AS new LEFT JOIN exported_pages AS old USING (url)
)
SELECT
    url,
    CASE
        WHEN old_difficulty IS NULL AND new_difficulty IS NULL THEN 'absent'
        WHEN old_difficulty IS NULL THEN 'added'
        WHEN new_difficulty IS NULL THEN 'removed'
        WHEN differing = '' THEN 'unchanged'
        ELSE 'changed'
    END AS change_kind,
    if(change_kind = 'changed', differing, '') AS changed_fields,
    old_difficulty,
    new_difficulty
FROM compared
