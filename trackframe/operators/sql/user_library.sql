-- Library items with name, cover and description resolved by item type.
SELECT pu.user_id, pu.playlist_id AS id,
       CASE WHEN ar.id IS NOT NULL THEN ar.name WHEN al.id IS NOT NULL THEN al.name ELSE p.name END AS name,
       u.username AS owner_name, pu.type,
       CASE WHEN ar.id IS NOT NULL THEN ar.image_url WHEN al.id IS NOT NULL THEN al.image_url
            ELSE p.cover_image_url END AS cover_image_url,
       CASE WHEN ar.id IS NOT NULL THEN 'Playlist của nghệ sĩ ' || ar.name
            WHEN al.id IS NOT NULL THEN 'Single: ' || al.name ELSE p.description END AS description,
       pu.created_at, pu.last_played
FROM playlist_user pu
JOIN users u ON u.id = pu.user_id
LEFT JOIN playlists p ON p.id = pu.playlist_id
LEFT JOIN artists ar ON ar.id = pu.playlist_id AND pu.type = 'artist'
LEFT JOIN albums al ON al.id = pu.playlist_id AND pu.type IN ('single', 'composite')
