-- Every held playlist's cards, flagged when the holder's Liked Songs contain the track.
WITH holders AS (
  SELECT DISTINCT user_id, playlist_id FROM playlist_user WHERE type = 'playlist'
), cards AS (
  SELECT DISTINCT pt.playlist_id, pt.track_id AS id
  FROM playlist_tracks pt
  WHERE pt.playlist_id IN (SELECT playlist_id FROM playlist_user)
    AND pt.track_id IN (SELECT s.track_id FROM songs s JOIN artists ar ON ar.id = s.artist_id
                        JOIN albums al ON al.id = s.album_id)
), liked AS (
  SELECT DISTINCT pu.user_id, pt.track_id
  FROM playlist_user pu JOIN playlists p ON p.id = pu.playlist_id AND p.name = 'Liked Songs'
  JOIN playlist_tracks pt ON pt.playlist_id = pu.playlist_id
)
SELECT h.user_id, h.playlist_id, c.id, l.track_id IS NOT NULL AS is_liked
FROM holders h JOIN cards c ON c.playlist_id = h.playlist_id
LEFT JOIN liked l ON l.user_id = h.user_id AND l.track_id = c.id
