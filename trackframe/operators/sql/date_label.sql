-- Short English date label of every library item.
SELECT playlist_id, user_id,
       strftime(created_at, '%b ') || CAST(day(created_at) AS VARCHAR) || strftime(created_at, ', %Y') AS label
FROM playlist_user
