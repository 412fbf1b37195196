-- Ten best-rated tracks with at least 20 current ratings.
WITH v AS (
  SELECT * FROM track_ratings
  WHERE user_oid IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5
), c AS (
  SELECT *, row_number() OVER (PARTITION BY user_oid, track_id ORDER BY rated_at DESC, rating_id DESC) AS rn
  FROM v
), s AS (
  SELECT track_id, avg(rating) AS mean_rating, count(*) AS n_ratings
  FROM c WHERE rn = 1 GROUP BY track_id HAVING count(*) >= 20
), k AS (
  SELECT *, row_number() OVER (ORDER BY mean_rating DESC, n_ratings DESC, track_id) AS rank FROM s
)
SELECT CAST(rank AS INTEGER) AS rank, track_id, mean_rating, n_ratings FROM k WHERE rank <= 10
