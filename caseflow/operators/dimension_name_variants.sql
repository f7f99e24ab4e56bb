-- Members whose names differ only by case, surrounding space or Unicode form.
WITH m AS (SELECT DISTINCT dimension, id, name FROM dimension_members WHERE name IS NOT NULL),
n AS (SELECT *, lower(regexp_replace(nfc_normalize(name), '^\s+|\s+$', '', 'g')) AS normal_name FROM m)
SELECT dimension, normal_name, list(name ORDER BY name, id) AS names, list(id ORDER BY name, id) AS ids
FROM n GROUP BY 1, 2 HAVING count(*) >= 2
