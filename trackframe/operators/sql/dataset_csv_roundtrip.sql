-- The exported dataset read back: equal to the 20-column dataset.
SELECT s.track_id, s.track_name, ar.name AS artists, al.name AS album_name, s.duration_ms, s.popularity,
       s.explicit, s.danceability, s.energy, s.key, s.loudness, s.mode, s.speechiness, s.acousticness,
       s.instrumentalness, s.liveness, s.valence, s.tempo, s.time_signature, s.track_genre
FROM songs s LEFT JOIN artists ar ON ar.id = s.artist_id LEFT JOIN albums al ON al.id = s.album_id
