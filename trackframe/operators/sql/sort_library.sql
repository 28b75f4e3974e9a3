-- Every existing user's items numbered newest added first, ties by id.
SELECT pu.user_id, pu.playlist_id AS id,
       CAST(row_number() OVER (PARTITION BY pu.user_id ORDER BY pu.created_at DESC NULLS LAST, pu.playlist_id) AS INTEGER) AS position
FROM playlist_user pu JOIN users u ON u.id = pu.user_id
