-- Cards of every album from that album's own joinable credits, numbered by track id.
WITH credits AS (
  SELECT s.track_id, s.track_name, s.artist_id, ar.name AS artist_name, s.album_id,
         al.name AS album_name, s.duration_ms, s.track_image_url
  FROM songs s JOIN artists ar ON ar.id = s.artist_id JOIN albums al ON al.id = s.album_id
), folded AS (
  SELECT album_id AS album_key, track_id,
         array_to_string(list_sort(list_distinct(list(artist_id))), ', ') AS artist_id,
         coalesce(array_to_string(list_sort(list_distinct(list(artist_name))), ', '), '') AS artist,
         arg_max({'title': track_name, 'album_id': album_id, 'album': album_name,
                  'ms': duration_ms, 'cover': track_image_url},
                 (artist_name IS NOT NULL, coalesce(artist_name, ''), artist_id)) AS p
  FROM credits GROUP BY album_id, track_id
)
SELECT album_key, track_id AS id, p.title AS title, artist_id, artist, p.album_id AS album_id, p.album AS album,
       CASE WHEN p.ms IS NULL THEN NULL
            ELSE printf('%d:%02d', CAST(floor(p.ms / 60000) AS BIGINT),
                        CAST(floor((((p.ms % 60000) + 60000) % 60000) / 1000) AS BIGINT)) END AS duration,
       p.cover AS cover_url, CAST(NULL AS VARCHAR) AS date_added,
       CAST(row_number() OVER (PARTITION BY album_key ORDER BY track_id) AS INTEGER) AS position
FROM folded
