-- Warehouse rows read, written and rejected (null user, track, time or emotion).
SELECT 'recommend' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND recommended_at IS NOT NULL) AS rows_written,
       count(*) FILTER (WHERE user_id IS NULL OR track_id IS NULL OR recommended_at IS NULL) AS rows_rejected
FROM recommend
UNION ALL
SELECT 'emotion_recommend', count(*),
       count(*) FILTER (WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND recommended_at IS NOT NULL AND emotion IS NOT NULL),
       count(*) FILTER (WHERE user_id IS NULL OR track_id IS NULL OR recommended_at IS NULL OR emotion IS NULL)
FROM emotion_recommend
