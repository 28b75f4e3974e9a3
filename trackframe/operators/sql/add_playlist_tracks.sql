-- Outcome of every add-track request in (ts, event_id) order.
WITH e AS (SELECT DISTINCT event_id, ts, user_id, item_id, track_id FROM app_events WHERE action = 'add_track'),
r AS (
  SELECT *, coalesce(user_id IN (SELECT id FROM users), false) AS known,
         EXISTS (SELECT 1 FROM playlist_user pu WHERE pu.user_id = e.user_id AND pu.playlist_id = e.item_id
                 AND pu.type = 'playlist') AS own
  FROM e
), v AS (
  SELECT event_id, row_number() OVER (PARTITION BY item_id, track_id ORDER BY ts, event_id) AS rn
  FROM r WHERE known AND own AND item_id IS NOT NULL AND track_id IS NOT NULL
)
SELECT r.event_id,
       CASE WHEN NOT r.known THEN 'forbidden'
            WHEN r.track_id IS NULL OR r.item_id IS NULL THEN 'invalid'
            WHEN NOT r.own THEN 'forbidden'
            WHEN v.rn > 1 OR EXISTS (SELECT 1 FROM playlist_tracks pt WHERE pt.playlist_id = r.item_id
                                     AND pt.track_id = r.track_id) THEN 'conflict'
            ELSE 'applied' END AS outcome
FROM r LEFT JOIN v ON v.event_id = r.event_id
