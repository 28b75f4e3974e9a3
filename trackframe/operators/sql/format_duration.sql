-- m:ss of every credit row's duration.
SELECT track_id, artist_id, duration_ms,
       CASE WHEN duration_ms IS NULL THEN NULL
            ELSE printf('%d:%02d', CAST(floor(duration_ms / 60000) AS BIGINT),
                        CAST(floor((((duration_ms % 60000) + 60000) % 60000) / 1000) AS BIGINT)) END AS duration
FROM songs
