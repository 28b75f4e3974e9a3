-- Held playlists (type playlist) of existing users not named exactly 'Liked Songs'.
SELECT pu.user_id, pu.playlist_id AS id, p.name
FROM playlist_user pu JOIN users u ON u.id = pu.user_id
LEFT JOIN playlists p ON p.id = pu.playlist_id
WHERE pu.type = 'playlist' AND (p.name IS NULL OR p.name <> 'Liked Songs')
