SELECT recipe_id, field_name, repair_rule, repaired_minutes FROM repairs
