-- Streamed liked state equals the batch result: the newest (ts, event_id) event decides.
WITH e AS (
  SELECT DISTINCT event_id, ts, user_id, track_id, action FROM app_events
  WHERE action IN ('like', 'unlike') AND user_id IS NOT NULL AND track_id IS NOT NULL
)
SELECT user_id, track_id, arg_max(action, (ts, event_id)) = 'like' AS is_liked,
       arg_max(event_id, (ts, event_id)) AS decided_by, arg_max(ts, (ts, event_id)) AS decided_at
FROM e GROUP BY user_id, track_id
