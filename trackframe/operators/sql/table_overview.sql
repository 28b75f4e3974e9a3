-- Row count of every stored table.
SELECT 'songs' AS table_name, count(*) AS row_count, CAST(NULL AS VARCHAR) AS error FROM songs
UNION ALL SELECT 'artists', count(*), NULL FROM artists
UNION ALL SELECT 'albums', count(*), NULL FROM albums
UNION ALL SELECT 'album_artists', count(*), NULL FROM album_artists
UNION ALL SELECT 'users', count(*), NULL FROM users
UNION ALL SELECT 'playlists', count(*), NULL FROM playlists
UNION ALL SELECT 'playlist_tracks', count(*), NULL FROM playlist_tracks
UNION ALL SELECT 'playlist_user', count(*), NULL FROM playlist_user
