-- Outcome of every save request in (ts, event_id) order.
WITH e AS (SELECT DISTINCT event_id, ts, user_id, item_id, body FROM app_events WHERE action = 'save_item'),
r AS (
  SELECT *, coalesce(user_id IN (SELECT id FROM users), false) AS known,
         CASE WHEN coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false)
              THEN json_extract_string(body, '$.type') END AS typ
  FROM e
), v AS (
  SELECT event_id, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts, event_id) AS rn
  FROM r WHERE known AND typ IN ('artist', 'single', 'composite') AND item_id IS NOT NULL
)
SELECT r.event_id,
       CASE WHEN NOT r.known THEN 'forbidden'
            WHEN NOT coalesce(r.typ IN ('artist', 'single', 'composite'), false) OR r.item_id IS NULL THEN 'invalid'
            WHEN v.rn > 1 OR EXISTS (SELECT 1 FROM playlist_user pu WHERE pu.user_id = r.user_id
                                     AND pu.playlist_id = r.item_id) THEN 'conflict'
            ELSE 'applied' END AS outcome
FROM r LEFT JOIN v ON v.event_id = r.event_id
