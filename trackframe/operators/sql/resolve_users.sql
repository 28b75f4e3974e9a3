-- Logged sign-up emails and usernames resolved to the smallest matching user id.
WITH s AS (
  SELECT DISTINCT body FROM app_events
  WHERE action = 'signup' AND json_valid(body) AND json_type(body) = 'OBJECT'
), ids AS (
  SELECT json_extract_string(body, '$.email') AS identifier FROM s
  UNION SELECT json_extract_string(body, '$.username') FROM s
)
SELECT i.identifier, min(u.id) AS user_id
FROM ids i JOIN users u ON u.email = i.identifier OR u.username = i.identifier
WHERE i.identifier IS NOT NULL
GROUP BY i.identifier
