-- For every credited artist id, the full cards of the tracks crediting it.
WITH credits AS (
  SELECT s.track_id, s.track_name, s.artist_id, ar.name AS artist_name, s.album_id,
         al.name AS album_name, s.duration_ms, s.track_image_url
  FROM songs s JOIN artists ar ON ar.id = s.artist_id JOIN albums al ON al.id = s.album_id
), cards AS (
  SELECT track_id,
         array_to_string(list_sort(list_distinct(list(artist_id))), ', ') AS artist_id,
         coalesce(array_to_string(list_sort(list_distinct(list(artist_name))), ', '), '') AS artist,
         arg_max({'title': track_name, 'album_id': album_id, 'album': album_name,
                  'ms': duration_ms, 'cover': track_image_url},
                 (artist_name IS NOT NULL, coalesce(artist_name, ''), artist_id)) AS p
  FROM credits GROUP BY track_id
), pairs AS (
  SELECT DISTINCT artist_id AS for_artist_id, track_id FROM songs
)
SELECT pr.for_artist_id, c.track_id AS id, c.p.title AS title, c.artist_id, c.artist,
       c.p.album_id AS album_id, c.p.album AS album,
       CASE WHEN c.p.ms IS NULL THEN NULL
            ELSE printf('%d:%02d', CAST(floor(c.p.ms / 60000) AS BIGINT),
                        CAST(floor((((c.p.ms % 60000) + 60000) % 60000) / 1000) AS BIGINT)) END AS duration,
       c.p.cover AS cover_url,
       CAST(row_number() OVER (PARTITION BY pr.for_artist_id ORDER BY c.track_id) AS INTEGER) AS position
FROM pairs pr JOIN cards c ON c.track_id = pr.track_id
