-- Per existing user and mood, the newest-minute batch as single-artist cards, newest first.
WITH c AS (
  SELECT * FROM emotion_recommend
  WHERE user_id IS NOT NULL AND recommended_at IS NOT NULL
    AND emotion IN ('lonely', 'chill', 'angry', 'happy', 'sad')
    AND user_id IN (SELECT id FROM users)
), b AS (
  SELECT c.user_id, c.emotion AS mood, c.track_id, max(c.recommended_at) AS at
  FROM c JOIN (SELECT user_id, emotion, max(recommended_at) AS m FROM c GROUP BY 1, 2) n
    ON n.user_id = c.user_id AND n.emotion = c.emotion
  WHERE floor(epoch_us(c.recommended_at) / 60000000) = floor(epoch_us(n.m) / 60000000)
  GROUP BY 1, 2, 3
), one AS (
  SELECT s.track_id, arg_min({'title': s.track_name, 'artist_id': s.artist_id, 'artist': ar.name,
                              'album_id': s.album_id, 'album': al.name, 'ms': s.duration_ms,
                              'cover': s.track_image_url}, s.artist_id) AS c
  FROM songs s JOIN artists ar ON ar.id = s.artist_id JOIN albums al ON al.id = s.album_id
  GROUP BY s.track_id
)
SELECT b.user_id, b.mood,
       CAST(row_number() OVER (PARTITION BY b.user_id, b.mood ORDER BY b.at DESC, b.track_id) AS INTEGER) AS position,
       b.track_id AS id, o.c.title AS title, o.c.artist_id AS artist_id, o.c.artist AS artist,
       o.c.album_id AS album_id, o.c.album AS album,
       CASE WHEN o.c.ms IS NULL THEN NULL
            ELSE printf('%d:%02d', CAST(floor(o.c.ms / 60000) AS BIGINT),
                        CAST(floor((((o.c.ms % 60000) + 60000) % 60000) / 1000) AS BIGINT)) END AS duration,
       o.c.cover AS cover_url
FROM b JOIN one o ON o.track_id = b.track_id
