-- Outcome and new playlist id of every create request.
WITH e AS (SELECT DISTINCT event_id, user_id, body FROM app_events WHERE action = 'create_playlist'),
r AS (
  SELECT event_id,
         CASE WHEN user_id IS NULL OR user_id NOT IN (SELECT id FROM users) THEN 'forbidden'
              WHEN NOT coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false)
                   OR json_extract_string(body, '$.name') IS NULL THEN 'invalid'
              ELSE 'applied' END AS outcome
  FROM e
), h AS (SELECT *, md5('playlist' || chr(1) || CAST(event_id AS VARCHAR)) AS m FROM r)
SELECT event_id, outcome,
       CASE WHEN outcome = 'applied' THEN substr(m, 1, 8) || '-' || substr(m, 9, 4) || '-' || substr(m, 13, 4)
            || '-' || substr(m, 17, 4) || '-' || substr(m, 21, 12) END AS playlist_id
FROM h
