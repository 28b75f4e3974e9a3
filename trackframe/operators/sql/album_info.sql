-- Album cards with aligned artist names and ids ordered by name (nulls last) then id.
WITH j AS (
  SELECT al.id, al.name, al.image_url, al.release_date, ar.name AS artist_name, ar.id AS artist_id
  FROM albums al JOIN album_artists aa ON aa.album_id = al.id JOIN artists ar ON ar.id = aa.artist_id
)
SELECT id, any_value(name) AS name, any_value(image_url) AS cover_image_url,
       any_value(release_date) AS release_date,
       string_agg(coalesce(artist_name, ''), ', ' ORDER BY artist_name IS NULL, artist_name, artist_id) AS artist_name,
       string_agg(artist_id, ', ' ORDER BY artist_name IS NULL, artist_name, artist_id) AS artist_id
FROM j GROUP BY id
