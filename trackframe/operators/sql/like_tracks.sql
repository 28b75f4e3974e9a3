-- Outcome of every like request; the target is the user's liked playlist (created when missing).
WITH e AS (SELECT DISTINCT event_id, ts, user_id, track_id FROM app_events WHERE action = 'like'),
lp AS (
  SELECT user_id, playlist_id FROM (
    SELECT pu.user_id, pu.playlist_id,
           row_number() OVER (PARTITION BY pu.user_id ORDER BY pu.created_at NULLS LAST, pu.playlist_id) AS rn
    FROM playlist_user pu JOIN playlists p ON p.id = pu.playlist_id AND p.name = 'Liked Songs'
  ) WHERE rn = 1
), r AS (SELECT *, coalesce(user_id IN (SELECT id FROM users), false) AS known FROM e),
v AS (
  SELECT r.event_id, lp.playlist_id AS target,
         row_number() OVER (PARTITION BY r.user_id, r.track_id ORDER BY r.ts, r.event_id) AS rn
  FROM r LEFT JOIN lp ON lp.user_id = r.user_id WHERE r.known AND r.track_id IS NOT NULL
)
SELECT r.event_id,
       CASE WHEN NOT r.known THEN 'forbidden' WHEN r.track_id IS NULL THEN 'invalid'
            WHEN v.rn > 1 OR EXISTS (SELECT 1 FROM playlist_tracks pt WHERE pt.playlist_id = v.target
                                     AND pt.track_id = r.track_id) THEN 'conflict'
            ELSE 'applied' END AS outcome
FROM r LEFT JOIN v ON v.event_id = r.event_id
