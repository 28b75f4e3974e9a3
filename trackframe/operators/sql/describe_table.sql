-- Declared columns, types and key flags of the stored tables.
SELECT * FROM (VALUES
 ('songs','track_id',1,'string',true),('songs','track_name',2,'string',false),('songs','popularity',3,'int',false),
 ('songs','duration_ms',4,'int',false),('songs','explicit',5,'boolean',false),('songs','danceability',6,'double',false),
 ('songs','energy',7,'double',false),('songs','key',8,'int',false),('songs','loudness',9,'double',false),
 ('songs','mode',10,'int',false),('songs','speechiness',11,'double',false),('songs','acousticness',12,'double',false),
 ('songs','instrumentalness',13,'double',false),('songs','liveness',14,'double',false),('songs','valence',15,'double',false),
 ('songs','tempo',16,'double',false),('songs','time_signature',17,'int',false),('songs','track_genre',18,'string',false),
 ('songs','artist_id',19,'string',true),('songs','album_id',20,'string',false),('songs','track_image_url',21,'string',false),
 ('artists','id',1,'string',true),('artists','name',2,'string',false),('artists','followers',3,'int',false),
 ('artists','image_url',4,'string',false),
 ('albums','id',1,'string',true),('albums','name',2,'string',false),('albums','release_date',3,'string',false),
 ('albums','image_url',4,'string',false),('albums','type',5,'string',false),
 ('album_artists','album_id',1,'string',true),('album_artists','artist_id',2,'string',true),
 ('users','id',1,'string',true),('users','username',2,'string',false),('users','email',3,'string',false),
 ('users','hashed_password',4,'string',false),('users','birthdate',5,'date',false),('users','gender',6,'string',false),
 ('users','roles',7,'string',false),
 ('playlists','id',1,'string',true),('playlists','name',2,'string',false),('playlists','description',3,'string',false),
 ('playlists','cover_image_url',4,'string',false),
 ('playlist_tracks','playlist_id',1,'string',true),('playlist_tracks','track_id',2,'string',true),
 ('playlist_tracks','date_added',3,'timestamp_ntz',false),
 ('playlist_user','playlist_id',1,'string',true),('playlist_user','user_id',2,'string',true),
 ('playlist_user','type',3,'string',false),('playlist_user','created_at',4,'timestamp_ntz',false),
 ('playlist_user','last_played',5,'timestamp_ntz',false)
) t(table_name, column_name, ordinal, data_type, is_primary)
