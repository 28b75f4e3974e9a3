-- ISO text of every playlist track's added time.
SELECT playlist_id, track_id,
       CASE WHEN date_added IS NULL THEN NULL
            WHEN microsecond(date_added) % 1000000 = 0 THEN strftime(date_added, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(date_added, '%Y-%m-%dT%H:%M:%S.%f') END AS date_added_iso
FROM playlist_tracks
