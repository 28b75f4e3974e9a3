-- Header of every playlist held by an existing user, from its earliest holder.
WITH j AS (
  SELECT p.id, p.name, u.username, pu.type, p.cover_image_url, p.description, pu.created_at,
         pu.last_played, pu.user_id,
         row_number() OVER (PARTITION BY p.id ORDER BY pu.created_at NULLS LAST, pu.user_id) AS rn
  FROM playlists p JOIN playlist_user pu ON pu.playlist_id = p.id JOIN users u ON u.id = pu.user_id
)
SELECT id, name, username AS owner_name, type, cover_image_url, description, created_at, last_played
FROM j WHERE rn = 1
