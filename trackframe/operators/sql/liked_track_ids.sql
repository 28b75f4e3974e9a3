-- One row per (Liked Songs link, playlist track).
SELECT pu.user_id, pt.track_id
FROM playlist_user pu JOIN playlists p ON p.id = pu.playlist_id AND p.name = 'Liked Songs'
JOIN playlist_tracks pt ON pt.playlist_id = pu.playlist_id
