-- Earliest-linked Liked Songs playlist of every user.
SELECT user_id, playlist_id FROM (
  SELECT pu.user_id, pu.playlist_id,
         row_number() OVER (PARTITION BY pu.user_id ORDER BY pu.created_at NULLS LAST, pu.playlist_id) AS rn
  FROM playlist_user pu JOIN playlists p ON p.id = pu.playlist_id AND p.name = 'Liked Songs'
) WHERE rn = 1
