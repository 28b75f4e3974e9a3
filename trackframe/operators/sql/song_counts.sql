-- Card counts: playlists (zero when empty), albums and credited artists, counting distinct tracks with a joinable credit.
WITH joinable AS (
  SELECT s.track_id, s.artist_id, s.album_id
  FROM songs s JOIN artists ar ON ar.id = s.artist_id JOIN albums al ON al.id = s.album_id
), in_playlists AS (
  SELECT pt.playlist_id, count(DISTINCT pt.track_id) AS n
  FROM playlist_tracks pt
  WHERE pt.playlist_id IN (SELECT playlist_id FROM playlist_user)
    AND pt.track_id IN (SELECT track_id FROM joinable)
  GROUP BY pt.playlist_id
)
SELECT 'playlist' AS kind, p.id AS parent_id, CAST(coalesce(ip.n, 0) AS BIGINT) AS n
FROM playlists p LEFT JOIN in_playlists ip ON ip.playlist_id = p.id
UNION ALL
SELECT 'album', album_id, CAST(count(DISTINCT track_id) AS BIGINT) FROM joinable GROUP BY album_id
UNION ALL
SELECT 'artist', s.artist_id, CAST(count(DISTINCT s.track_id) AS BIGINT)
FROM songs s WHERE s.track_id IN (SELECT track_id FROM joinable) GROUP BY s.artist_id
