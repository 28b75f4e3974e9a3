-- Names of the stored tables.
SELECT * FROM (VALUES ('songs'), ('artists'), ('albums'), ('album_artists'), ('users'), ('playlists'),
                      ('playlist_tracks'), ('playlist_user')) t(table_name)
