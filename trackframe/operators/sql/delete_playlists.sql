-- Outcome of every playlist delete request: the first owner request per (user, playlist) applies.
WITH e AS (SELECT DISTINCT event_id, ts, user_id, item_id FROM app_events WHERE action = 'delete_playlist'),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts, event_id) AS rn,
         EXISTS (SELECT 1 FROM playlist_user pu WHERE pu.user_id = e.user_id AND pu.playlist_id = e.item_id
                 AND pu.type = 'playlist') AS own
  FROM e
)
SELECT event_id,
       CASE WHEN user_id IS NULL OR user_id NOT IN (SELECT id FROM users) THEN 'forbidden'
            WHEN NOT own OR rn > 1 THEN 'not_found' ELSE 'applied' END AS outcome
FROM r
