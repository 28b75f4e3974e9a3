-- Distinct events with a usability status.
WITH e AS (SELECT DISTINCT * FROM app_events)
SELECT *, CASE WHEN user_id IS NULL THEN 'no_user'
               WHEN action IN ('search', 'create_playlist', 'edit_playlist', 'save_item', 'signup', 'update_profile')
                    AND NOT coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) THEN 'bad_body'
               ELSE 'ok' END AS status
FROM e
