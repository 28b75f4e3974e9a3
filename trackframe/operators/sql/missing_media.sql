-- Tracks whose audio object the store doesn't list, with a safe staging file name.
WITH keyed AS (
  SELECT track_id, min(track_name) AS title, 'tracks/' || lower(min(track_name)) || '.mp3' AS media_key FROM songs GROUP BY track_id
), shared AS (
  SELECT *, count(*) OVER (PARTITION BY media_key) AS shared_by,
         trim(regexp_replace(title, '[^\p{L}\p{N} _-]', '', 'g'), ' ') AS kept
  FROM keyed WHERE media_key IS NOT NULL
)
SELECT track_id, media_key, shared_by, CASE WHEN kept = '' THEN 'track' ELSE kept END AS filename
FROM shared WHERE media_key NOT IN (SELECT key FROM media_objects)
