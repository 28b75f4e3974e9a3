-- Streamed last-played times equal the batch result: stored value or the newest play (UTC+7).
WITH p AS (
  SELECT user_id, item_id, max(ts) AS m FROM (SELECT DISTINCT event_id, ts, user_id, item_id FROM app_events
                                              WHERE action = 'play') GROUP BY 1, 2
)
SELECT pu.playlist_id, pu.user_id,
       greatest(pu.last_played, CAST(timezone('UTC', p.m) AS TIMESTAMP) + INTERVAL 7 HOUR) AS last_played
FROM playlist_user pu JOIN p ON p.user_id = pu.user_id AND p.item_id = pu.playlist_id
