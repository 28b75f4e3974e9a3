-- Artist card of every artist.
SELECT id, name, image_url AS profile_image_url FROM artists
