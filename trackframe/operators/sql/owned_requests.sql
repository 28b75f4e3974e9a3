-- Playlist change requests with whether the requester holds the playlist as type playlist.
WITH r AS (
  SELECT DISTINCT event_id, action, user_id, item_id FROM app_events
  WHERE action IN ('add_track', 'remove_track', 'edit_playlist', 'delete_playlist')
)
SELECT r.event_id, r.action, r.user_id, r.item_id,
       coalesce(EXISTS (SELECT 1 FROM playlist_user pu WHERE pu.user_id = r.user_id
                        AND pu.playlist_id = r.item_id AND pu.type = 'playlist'), false) AS owned
FROM r
