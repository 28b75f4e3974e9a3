-- Brute-force exact ten nearest neighbours over valid vectors, seed removed afterwards.
WITH v AS (
  SELECT track_id, features FROM track_features
  WHERE features IS NOT NULL AND len(features) = 32
    AND list_bool_and(list_transform(features, lambda x: isfinite(x)))
), p AS (
  SELECT a.track_id AS seed_id, b.track_id AS neighbor_id,
         sqrt(list_sum(list_transform(range(1, 33), lambda i: (CAST(a.features[i] AS DOUBLE) - CAST(b.features[i] AS DOUBLE)) ^ 2))) AS distance
  FROM v a, v b
), r AS (
  SELECT *, row_number() OVER (PARTITION BY seed_id ORDER BY distance, neighbor_id) AS rank FROM p
)
SELECT seed_id, neighbor_id, CAST(rank AS INTEGER) AS rank, distance FROM r
WHERE rank <= 10 AND seed_id <> neighbor_id
