WITH links AS (
  SELECT playlist_id, user_id, CASE
    WHEN type = 'artist' THEN playlist_id IN (SELECT id FROM artists)
    WHEN type IN ('single', 'composite') THEN playlist_id IN (SELECT id FROM albums)
    ELSE playlist_id IN (SELECT id FROM playlists) END AS item
  FROM playlist_user
), removed AS (
  SELECT 'playlist_user' AS table_name, playlist_id, user_id AS member_id,
    CASE WHEN NOT item THEN 'no_item' WHEN user_id NOT IN (SELECT id FROM users) THEN 'no_member' END AS reason
  FROM links
  UNION ALL
  SELECT 'playlist_tracks', playlist_id, track_id,
    CASE WHEN playlist_id NOT IN (SELECT id FROM playlists) THEN 'no_item'
         WHEN track_id NOT IN (SELECT track_id FROM songs) THEN 'no_member' END
  FROM playlist_tracks
)
SELECT * FROM removed WHERE reason IS NOT NULL
