SELECT count(*) AS match_count FROM timed_recipes WHERE has_beef
