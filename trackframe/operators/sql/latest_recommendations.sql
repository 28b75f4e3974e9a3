-- The 15 newest recommendation rows per user.
SELECT user_id, rank, track_id, recommended_at FROM (
  SELECT user_id, track_id, recommended_at,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY recommended_at DESC NULLS LAST,
                                 track_id ASC NULLS LAST) AS INTEGER) AS rank
  FROM recommend WHERE user_id IS NOT NULL
) WHERE rank <= 15
