SELECT line_id, file_name, line_no, line_text FROM json_lines WHERE NOT is_blank AND NOT is_object
