-- Packed artist ids and names of every card split on ', ' and paired by position.
WITH credits AS (
  SELECT s.track_id, s.artist_id, ar.name AS artist_name
  FROM songs s JOIN artists ar ON ar.id = s.artist_id JOIN albums al ON al.id = s.album_id
), cards AS (
  SELECT track_id,
         string_split(array_to_string(list_sort(list_distinct(list(artist_id))), ', '), ', ') AS ids,
         string_split(coalesce(array_to_string(list_sort(list_distinct(list(artist_name))), ', '), ''), ', ') AS names
  FROM credits GROUP BY track_id
)
SELECT track_id, CAST(pos AS INTEGER) AS pos, ids[pos + 1] AS artist_id_part, names[pos + 1] AS artist_part
FROM cards, range(0, greatest(len(ids), len(names))) r(pos)
