-- Per user: usable events, distinct tracks, mean current rating, first and last time.
WITH v AS (
  SELECT DISTINCT * FROM track_ratings
  WHERE user_oid IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5
), c AS (
  SELECT *, row_number() OVER (PARTITION BY user_oid, track_id ORDER BY rated_at DESC, rating_id DESC) AS rn
  FROM v
), a AS (
  SELECT user_oid, count(*) AS n_events, count(DISTINCT track_id) AS n_tracks,
         min(rated_at) AS first_at, max(rated_at) AS last_at
  FROM v GROUP BY user_oid
), m AS (
  SELECT user_oid, avg(rating) AS mean_rating FROM c WHERE rn = 1 GROUP BY user_oid
)
SELECT a.user_oid, n_events, n_tracks, mean_rating, first_at, last_at FROM a JOIN m USING (user_oid)
