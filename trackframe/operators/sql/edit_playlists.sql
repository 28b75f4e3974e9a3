-- Outcome of every playlist edit request.
WITH e AS (SELECT DISTINCT event_id, user_id, item_id, body FROM app_events WHERE action = 'edit_playlist')
SELECT event_id,
       CASE WHEN user_id IS NULL OR user_id NOT IN (SELECT id FROM users) THEN 'forbidden'
            WHEN NOT EXISTS (SELECT 1 FROM playlist_user pu WHERE pu.user_id = e.user_id
                             AND pu.playlist_id = e.item_id AND pu.type = 'playlist') THEN 'forbidden'
            WHEN item_id IS NULL OR item_id NOT IN (SELECT id FROM playlists) THEN 'not_found'
            WHEN NOT coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) THEN 'invalid'
            ELSE 'applied' END AS outcome
FROM e
