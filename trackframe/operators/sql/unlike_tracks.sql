-- Outcome of every unlike request.
WITH e AS (SELECT DISTINCT event_id, user_id FROM app_events WHERE action = 'unlike'),
lp AS (
  SELECT DISTINCT pu.user_id FROM playlist_user pu JOIN playlists p ON p.id = pu.playlist_id AND p.name = 'Liked Songs'
)
SELECT event_id,
       CASE WHEN user_id IS NULL OR user_id NOT IN (SELECT id FROM users) THEN 'forbidden'
            WHEN user_id NOT IN (SELECT user_id FROM lp) THEN 'not_found' ELSE 'applied' END AS outcome
FROM e
