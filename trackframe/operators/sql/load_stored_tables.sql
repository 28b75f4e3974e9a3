-- Rows read, written and rejected per stored table: a row is rejected when a key or
-- NOT NULL column is null or its key (users: also email) occurs on several rows.
WITH s AS (
  SELECT (track_id IS NULL OR artist_id IS NULL
          OR count(*) OVER (PARTITION BY track_id, artist_id) > 1) AS bad FROM songs
), ar AS (
  SELECT (id IS NULL OR count(*) OVER (PARTITION BY id) > 1) AS bad FROM artists
), al AS (
  SELECT (id IS NULL OR count(*) OVER (PARTITION BY id) > 1) AS bad FROM albums
), aa AS (
  SELECT (album_id IS NULL OR artist_id IS NULL
          OR count(*) OVER (PARTITION BY album_id, artist_id) > 1) AS bad FROM album_artists
), u AS (
  SELECT (id IS NULL OR username IS NULL OR email IS NULL OR hashed_password IS NULL OR birthdate IS NULL
          OR roles IS NULL OR count(*) OVER (PARTITION BY id) > 1
          OR (email IS NOT NULL AND count(*) OVER (PARTITION BY email) > 1)) AS bad FROM users
), p AS (
  SELECT (id IS NULL OR name IS NULL OR count(*) OVER (PARTITION BY id) > 1) AS bad FROM playlists
), pt AS (
  SELECT (playlist_id IS NULL OR track_id IS NULL
          OR count(*) OVER (PARTITION BY playlist_id, track_id) > 1) AS bad FROM playlist_tracks
), pu AS (
  SELECT (playlist_id IS NULL OR user_id IS NULL OR type IS NULL
          OR count(*) OVER (PARTITION BY playlist_id, user_id) > 1) AS bad FROM playlist_user
), all_rows AS (
  SELECT 'songs' AS table_name, bad FROM s UNION ALL SELECT 'artists', bad FROM ar
  UNION ALL SELECT 'albums', bad FROM al UNION ALL SELECT 'album_artists', bad FROM aa
  UNION ALL SELECT 'users', bad FROM u UNION ALL SELECT 'playlists', bad FROM p
  UNION ALL SELECT 'playlist_tracks', bad FROM pt UNION ALL SELECT 'playlist_user', bad FROM pu
)
SELECT table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT bad) AS rows_written,
       count(*) FILTER (WHERE bad) AS rows_rejected
FROM all_rows GROUP BY table_name
