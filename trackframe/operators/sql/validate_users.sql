-- Sign-up payloads with the first failing check as reason (null when valid).
WITH e AS (SELECT DISTINCT event_id, body FROM app_events WHERE action = 'signup'),
p AS (
  SELECT event_id, coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS ok,
         json_extract_string(body, '$.username') AS username, json_extract_string(body, '$.email') AS email,
         json_extract_string(body, '$.birthdate') AS birth, json_extract_string(body, '$.gender') AS gender
  FROM e
), r AS (
  SELECT *, CASE WHEN NOT ok THEN 'bad_json'
                 WHEN coalesce(username, '') = '' OR coalesce(email, '') = '' OR coalesce(birth, '') = '' THEN 'missing_field'
                 WHEN NOT regexp_full_match(email, '[^@\s]+@[^@\s.]+(\.[^@\s.]+)+') THEN 'bad_email'
                 WHEN NOT regexp_full_match(birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      OR try_strptime(birth, '%Y-%m-%d') IS NULL THEN 'bad_date' END AS reason
  FROM p
)
SELECT event_id, CASE WHEN ok THEN username END AS username, CASE WHEN ok THEN email END AS email,
       CASE WHEN reason IS NULL THEN CAST(try_strptime(birth, '%Y-%m-%d') AS DATE) END AS birthdate,
       CASE WHEN ok THEN gender END AS gender, reason
FROM r
