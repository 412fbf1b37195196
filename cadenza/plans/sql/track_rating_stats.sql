-- Per track over current ratings: count, raters, mean, min and max.
WITH v AS (
  SELECT * FROM track_ratings
  WHERE user_oid IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5
), c AS (
  SELECT *, row_number() OVER (PARTITION BY user_oid, track_id ORDER BY rated_at DESC, rating_id DESC) AS rn
  FROM v
)
SELECT track_id, count(*) AS n_ratings, count(DISTINCT user_oid) AS n_users,
       avg(rating) AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM c WHERE rn = 1 GROUP BY track_id
