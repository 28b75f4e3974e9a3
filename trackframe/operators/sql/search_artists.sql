-- Every logged search term against artist names under LIKE containment.
WITH terms AS (
  SELECT DISTINCT json_extract_string(body, '$.query') AS query FROM app_events
  WHERE action = 'search' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_extract_string(body, '$.query') IS NOT NULL
), pats AS (
  SELECT query, '%' || lower(query) || '%' AS pat FROM terms
  WHERE NOT regexp_matches(query, '(^|[^\\])(\\\\)*\\$')
)
SELECT p.query, a.id, a.name, a.image_url AS profile_image_url
FROM pats p JOIN artists a ON lower(a.name) LIKE p.pat ESCAPE '\'
