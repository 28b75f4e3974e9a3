-- Library items of existing users whose name contains 'song', ignoring case.
WITH items AS (
  SELECT pu.user_id, pu.playlist_id AS id, pu.type,
         CASE WHEN ar.id IS NOT NULL THEN ar.name WHEN al.id IS NOT NULL THEN al.name ELSE p.name END AS name
  FROM playlist_user pu JOIN users u ON u.id = pu.user_id
  LEFT JOIN playlists p ON p.id = pu.playlist_id
  LEFT JOIN artists ar ON ar.id = pu.playlist_id AND pu.type = 'artist'
  LEFT JOIN albums al ON al.id = pu.playlist_id AND pu.type IN ('single', 'composite')
)
SELECT user_id, id, name, type FROM items WHERE contains(lower(name), 'song')
