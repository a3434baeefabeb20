WITH counted_uses AS (
    SELECT *, count(*) OVER (PARTITION BY term_id) AS uses
    FROM term_uses JOIN searchable_terms USING (term_id)
)
SELECT
    a.term_id AS term_id_a,
    b.term_id AS term_id_b,
    count(*) AS pair_count,
    a.uses AS count_a,
    b.uses AS count_b,
    count(*) * (SELECT count(*) FROM recipes) / (a.uses * b.uses) AS lift
FROM counted_uses AS a JOIN counted_uses AS b USING (recipe_id)
WHERE a.term_id < b.term_id
    AND NOT contains(a.phrase, b.phrase)
    AND NOT contains(b.phrase, a.phrase)
GROUP BY a.term_id, b.term_id, a.uses, b.uses
HAVING count(*) >= 5
