-- Status of every track vector.
SELECT tf.track_id, CAST(len(tf.features) AS INTEGER) AS n_values,
       CASE WHEN tf.features IS NULL THEN 'null'
            WHEN len(tf.features) <> 32 THEN 'wrong_length'
            WHEN NOT list_bool_and(list_transform(tf.features, lambda x: isfinite(x))) THEN 'not_finite'
            WHEN tf.track_id NOT IN (SELECT track_id FROM songs) THEN 'unknown_track'
            ELSE 'ok' END AS status
FROM track_features tf
