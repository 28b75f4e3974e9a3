-- Sidebar rows: owner text by type and a default cover for non-playlist items without one.
WITH items AS (
  SELECT pu.user_id, pu.playlist_id AS id, pu.type, u.username AS owner_name,
         CASE WHEN ar.id IS NOT NULL THEN ar.name WHEN al.id IS NOT NULL THEN al.name ELSE p.name END AS name,
         CASE WHEN ar.id IS NOT NULL THEN ar.image_url WHEN al.id IS NOT NULL THEN al.image_url
              ELSE p.cover_image_url END AS cover_image_url
  FROM playlist_user pu JOIN users u ON u.id = pu.user_id
  LEFT JOIN playlists p ON p.id = pu.playlist_id
  LEFT JOIN artists ar ON ar.id = pu.playlist_id AND pu.type = 'artist'
  LEFT JOIN albums al ON al.id = pu.playlist_id AND pu.type IN ('single', 'composite')
), info AS (
  SELECT al.id, string_agg(coalesce(ar.name, ''), ', ' ORDER BY ar.name IS NULL, ar.name, ar.id) AS artist_name
  FROM albums al JOIN album_artists aa ON aa.album_id = al.id JOIN artists ar ON ar.id = aa.artist_id
  GROUP BY al.id
)
SELECT i.user_id, i.id, i.type, i.name,
       CASE WHEN i.type = 'playlist' THEN i.owner_name
            WHEN i.type = 'artist' THEN (SELECT a.name FROM artists a WHERE a.id = i.id)
            WHEN i.type IN ('single', 'composite') THEN (SELECT f.artist_name FROM info f WHERE f.id = i.id)
       END AS owner,
       CASE WHEN i.type <> 'playlist' AND (i.cover_image_url IS NULL OR i.cover_image_url = '')
            THEN '/default_cover.jpg' ELSE i.cover_image_url END AS cover
FROM items i
