-- Track cards of every held playlist, joined first and folded per playlist and track.
WITH credits AS (
  SELECT pt.playlist_id, pt.date_added, s.track_id, s.track_name, s.artist_id, ar.name AS artist_name,
         s.album_id, al.name AS album_name, s.duration_ms, s.track_image_url
  FROM playlist_tracks pt
  JOIN songs s ON s.track_id = pt.track_id
  JOIN artists ar ON ar.id = s.artist_id
  JOIN albums al ON al.id = s.album_id
  WHERE pt.playlist_id IN (SELECT playlist_id FROM playlist_user)
), folded AS (
  SELECT playlist_id, track_id, any_value(date_added) AS date_added,
         array_to_string(list_sort(list_distinct(list(artist_id))), ', ') AS artist_id,
         coalesce(array_to_string(list_sort(list_distinct(list(artist_name))), ', '), '') AS artist,
         arg_max({'title': track_name, 'album_id': album_id, 'album': album_name,
                  'ms': duration_ms, 'cover': track_image_url},
                 (artist_name IS NOT NULL, coalesce(artist_name, ''), artist_id)) AS p
  FROM credits GROUP BY playlist_id, track_id
)
SELECT playlist_id, track_id AS id, p.title AS title, artist_id, artist, p.album_id AS album_id,
       p.album AS album,
       CASE WHEN p.ms IS NULL THEN NULL
            ELSE printf('%d:%02d', CAST(floor(p.ms / 60000) AS BIGINT),
                        CAST(floor((((p.ms % 60000) + 60000) % 60000) / 1000) AS BIGINT)) END AS duration,
       p.cover AS cover_url,
       CASE WHEN date_added IS NULL THEN NULL
            WHEN microsecond(date_added) % 1000000 = 0 THEN strftime(date_added, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(date_added, '%Y-%m-%dT%H:%M:%S.%f') END AS date_added,
       CAST(row_number() OVER (PARTITION BY playlist_id ORDER BY date_added NULLS LAST, track_id) AS INTEGER) AS position
FROM folded
