-- Outcome of every remove-item request: the first request for a stored link applies.
WITH e AS (SELECT DISTINCT event_id, ts, user_id, item_id FROM app_events WHERE action = 'remove_item'),
r AS (SELECT *, coalesce(user_id IN (SELECT id FROM users), false) AS known FROM e),
v AS (
  SELECT event_id, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts, event_id) AS rn
  FROM r WHERE known
)
SELECT r.event_id,
       CASE WHEN NOT r.known THEN 'forbidden'
            WHEN v.rn = 1 AND EXISTS (SELECT 1 FROM playlist_user pu WHERE pu.user_id = r.user_id
                                      AND pu.playlist_id = r.item_id) THEN 'applied'
            ELSE 'not_found' END AS outcome
FROM r LEFT JOIN v ON v.event_id = r.event_id
