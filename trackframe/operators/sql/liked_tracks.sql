-- Liked tracks as cards, merged over every Liked Songs playlist of the user.
WITH liked AS (
  SELECT pu.user_id, pt.track_id, max(pt.date_added) AS date_added
  FROM playlist_user pu JOIN playlists p ON p.id = pu.playlist_id AND p.name = 'Liked Songs'
  JOIN playlist_tracks pt ON pt.playlist_id = pu.playlist_id
  GROUP BY pu.user_id, pt.track_id
), credits AS (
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
)
SELECT l.user_id, c.track_id AS id, c.p.title AS title, c.artist_id, c.artist, c.p.album_id AS album_id,
       c.p.album AS album,
       CASE WHEN c.p.ms IS NULL THEN NULL
            ELSE printf('%d:%02d', CAST(floor(c.p.ms / 60000) AS BIGINT),
                        CAST(floor((((c.p.ms % 60000) + 60000) % 60000) / 1000) AS BIGINT)) END AS duration,
       c.p.cover AS cover_url,
       CASE WHEN l.date_added IS NULL THEN NULL
            WHEN microsecond(l.date_added) % 1000000 = 0 THEN strftime(l.date_added, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(l.date_added, '%Y-%m-%dT%H:%M:%S.%f') END AS date_added
FROM liked l JOIN cards c ON c.track_id = l.track_id
