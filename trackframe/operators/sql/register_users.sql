-- Outcome and new user id of every sign-up: valid payloads with an unused e-mail, first per e-mail.
WITH e AS (SELECT DISTINCT event_id, ts, body FROM app_events WHERE action = 'signup'),
p AS (
  SELECT event_id, ts, coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS ok,
         json_extract_string(body, '$.username') AS username, json_extract_string(body, '$.email') AS email,
         json_extract_string(body, '$.birthdate') AS birth
  FROM e
), v AS (
  SELECT *, ok AND coalesce(username, '') <> '' AND coalesce(email, '') <> '' AND coalesce(birth, '') <> ''
            AND regexp_full_match(email, '[^@\s]+@[^@\s.]+(\.[^@\s.]+)+')
            AND regexp_full_match(birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND try_strptime(birth, '%Y-%m-%d') IS NOT NULL AS valid
  FROM p
), f AS (
  SELECT event_id, row_number() OVER (PARTITION BY email ORDER BY ts, event_id) AS rn
  FROM v WHERE valid AND email NOT IN (SELECT email FROM users)
), o AS (
  SELECT v.event_id, CASE WHEN f.rn = 1 THEN 'applied' ELSE 'invalid' END AS outcome
  FROM v LEFT JOIN f ON f.event_id = v.event_id
), h AS (SELECT *, md5('user' || chr(1) || CAST(event_id AS VARCHAR)) AS m FROM o)
SELECT event_id, outcome,
       CASE WHEN outcome = 'applied' THEN substr(m, 1, 8) || '-' || substr(m, 9, 4) || '-' || substr(m, 13, 4)
            || '-' || substr(m, 17, 4) || '-' || substr(m, 21, 12) END AS user_id
FROM h
