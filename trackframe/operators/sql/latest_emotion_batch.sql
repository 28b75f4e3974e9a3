-- Per user and mood, every row in the UTC clock minute of the newest row.
WITH c AS (
  SELECT * FROM emotion_recommend
  WHERE user_id IS NOT NULL AND recommended_at IS NOT NULL
    AND emotion IN ('lonely', 'chill', 'angry', 'happy', 'sad')
)
SELECT c.user_id, c.emotion, c.track_id, c.recommended_at
FROM c JOIN (SELECT user_id, emotion, max(recommended_at) AS m FROM c GROUP BY 1, 2) n
  ON n.user_id = c.user_id AND n.emotion = c.emotion
WHERE floor(epoch_us(c.recommended_at) / 60000000) = floor(epoch_us(n.m) / 60000000)
