SELECT name, ingredients, url, image, cooktime, recipeyield, datepublished, preptime, description
FROM json_recipes
