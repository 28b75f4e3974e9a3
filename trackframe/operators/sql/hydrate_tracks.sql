-- Ranked ids as single-artist cards (smallest joinable artist id), renumbered by best rank.
WITH ranked AS (
  SELECT user_id, track_id, rank FROM (
    SELECT user_id, track_id,
           row_number() OVER (PARTITION BY user_id ORDER BY recommended_at DESC NULLS LAST,
                              track_id ASC NULLS LAST) AS rank
    FROM recommend WHERE user_id IS NOT NULL
  ) WHERE rank <= 15
), best AS (
  SELECT user_id, track_id, min(rank) AS r FROM ranked WHERE track_id IS NOT NULL GROUP BY 1, 2
), one AS (
  SELECT s.track_id, arg_min({'title': s.track_name, 'artist_id': s.artist_id, 'artist': ar.name,
                              'album_id': s.album_id, 'album': al.name, 'ms': s.duration_ms,
                              'cover': s.track_image_url}, s.artist_id) AS c
  FROM songs s JOIN artists ar ON ar.id = s.artist_id JOIN albums al ON al.id = s.album_id
  GROUP BY s.track_id
)
SELECT b.user_id, CAST(row_number() OVER (PARTITION BY b.user_id ORDER BY b.r, b.track_id) AS INTEGER) AS position,
       b.track_id AS id, o.c.title AS title, o.c.artist_id AS artist_id, o.c.artist AS artist,
       o.c.album_id AS album_id, o.c.album AS album,
       CASE WHEN o.c.ms IS NULL THEN NULL
            ELSE printf('%d:%02d', CAST(floor(o.c.ms / 60000) AS BIGINT),
                        CAST(floor((((o.c.ms % 60000) + 60000) % 60000) / 1000) AS BIGINT)) END AS duration,
       o.c.cover AS cover_url
FROM best b JOIN one o ON o.track_id = b.track_id
