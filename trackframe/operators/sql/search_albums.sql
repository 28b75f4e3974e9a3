-- Every logged search term against album names, with all joined artists.
WITH terms AS (
  SELECT DISTINCT json_extract_string(body, '$.query') AS query FROM app_events
  WHERE action = 'search' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_extract_string(body, '$.query') IS NOT NULL
), pats AS (
  SELECT query, '%' || lower(query) || '%' AS pat FROM terms
  WHERE NOT regexp_matches(query, '(^|[^\\])(\\\\)*\\$')
)
SELECT p.query, al.id, any_value(al.name) AS name, any_value(al.image_url) AS cover_image_url,
       any_value(al.release_date) AS release_date,
       coalesce(array_to_string(list_sort(list_distinct(list(ar.name))), ', '), '') AS artist_name,
       array_to_string(list_sort(list_distinct(list(ar.id))), ', ') AS artist_id
FROM pats p JOIN albums al ON lower(al.name) LIKE p.pat ESCAPE '\'
JOIN album_artists aa ON aa.album_id = al.id JOIN artists ar ON ar.id = aa.artist_id
GROUP BY p.query, al.id
