-- Current rating per (user, track): latest rated_at, ties to the larger rating_id.
WITH v AS (
  SELECT * FROM track_ratings
  WHERE user_oid IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_oid, track_id ORDER BY rated_at DESC, rating_id DESC) AS rn
  FROM v
)
SELECT user_oid, track_id, rating, rated_at, rating_id FROM r WHERE rn = 1
