-- Joined artist rows per album and the single/composite label.
SELECT al.id AS album_id, count(*) AS artist_count,
       CASE WHEN count(*) > 1 THEN 'composite' ELSE 'single' END AS kind
FROM albums al JOIN album_artists aa ON aa.album_id = al.id JOIN artists ar ON ar.id = aa.artist_id
GROUP BY al.id
