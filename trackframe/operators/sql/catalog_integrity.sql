-- Non-null references, dangling ones and distinct dangling values per relation.
WITH refs AS (
  SELECT 'songs.artist_id' AS relation, artist_id AS v, artist_id IN (SELECT id FROM artists) AS ok FROM songs
  UNION ALL SELECT 'songs.album_id', album_id, album_id IN (SELECT id FROM albums) FROM songs
  UNION ALL SELECT 'album_artists.album_id', album_id, album_id IN (SELECT id FROM albums) FROM album_artists
  UNION ALL SELECT 'album_artists.artist_id', artist_id, artist_id IN (SELECT id FROM artists) FROM album_artists
  UNION ALL SELECT 'playlist_tracks.playlist_id', playlist_id, playlist_id IN (SELECT id FROM playlists) FROM playlist_tracks
  UNION ALL SELECT 'playlist_tracks.track_id', track_id, track_id IN (SELECT track_id FROM songs) FROM playlist_tracks
  UNION ALL SELECT 'playlist_user.user_id', user_id, user_id IN (SELECT id FROM users) FROM playlist_user
  UNION ALL SELECT 'playlist_user.playlist_id', playlist_id,
    CASE WHEN type = 'playlist' THEN playlist_id IN (SELECT id FROM playlists)
         WHEN type = 'artist' THEN playlist_id IN (SELECT id FROM artists)
         WHEN type IN ('single', 'composite') THEN playlist_id IN (SELECT id FROM albums)
         ELSE false END
  FROM playlist_user
)
SELECT relation, count(*) AS rows, count(*) FILTER (WHERE NOT ok) AS dangling,
       count(DISTINCT v) FILTER (WHERE NOT ok) AS distinct_dangling
FROM refs WHERE v IS NOT NULL GROUP BY relation
