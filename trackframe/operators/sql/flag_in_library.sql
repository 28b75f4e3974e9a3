-- Whether each (user, item) a user tried to save is already held, by id alone.
WITH pairs AS (
  SELECT DISTINCT user_id, item_id FROM app_events
  WHERE action = 'save_item' AND user_id IS NOT NULL AND item_id IS NOT NULL
)
SELECT p.user_id, p.item_id,
       EXISTS (SELECT 1 FROM playlist_user pu WHERE pu.user_id = p.user_id AND pu.playlist_id = p.item_id) AS is_added
FROM pairs p
