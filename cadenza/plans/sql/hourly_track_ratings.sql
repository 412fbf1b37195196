-- Usable distinct events counted and averaged per track and hour of rated_at.
WITH v AS (
  SELECT DISTINCT * FROM track_ratings
  WHERE user_oid IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5
)
SELECT track_id, date_trunc('hour', rated_at) AS window_start, count(*) AS n_ratings,
       avg(rating) AS mean_rating
FROM v GROUP BY track_id, date_trunc('hour', rated_at)
