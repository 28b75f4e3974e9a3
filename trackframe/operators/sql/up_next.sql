-- For every held playlist's card, the ids at the next ten positions (position order: date added, nulls last, then id).
WITH cards AS (
  SELECT pt.playlist_id, pt.track_id AS id, any_value(pt.date_added) AS date_added
  FROM playlist_tracks pt
  WHERE pt.playlist_id IN (SELECT playlist_id FROM playlist_user)
    AND pt.track_id IN (SELECT s.track_id FROM songs s JOIN artists ar ON ar.id = s.artist_id
                        JOIN albums al ON al.id = s.album_id)
  GROUP BY pt.playlist_id, pt.track_id
), numbered AS (
  SELECT playlist_id, id,
         CAST(row_number() OVER (PARTITION BY playlist_id ORDER BY date_added NULLS LAST, id) AS INTEGER) AS position
  FROM cards
)
SELECT a.playlist_id, a.id, a.position,
       coalesce((SELECT list(b.id ORDER BY b.position) FROM numbered b
                 WHERE b.playlist_id = a.playlist_id AND b.position BETWEEN a.position + 1 AND a.position + 10),
                []::VARCHAR[]) AS up_next
FROM numbered a
