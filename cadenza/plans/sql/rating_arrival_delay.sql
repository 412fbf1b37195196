-- Usable distinct events by arrival delay bucket (upper bound in hours, null for later).
WITH v AS (
  SELECT DISTINCT rating_id, user_oid, track_id, rating, rated_at, received_at FROM track_ratings
  WHERE user_oid IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5
), d AS (
  SELECT (epoch_us(received_at) - epoch_us(rated_at)) / 3.6e9 AS h FROM v
)
SELECT CAST(CASE WHEN h < 1 THEN 1 WHEN h < 6 THEN 6 WHEN h < 24 THEN 24 WHEN h < 72 THEN 72
                 WHEN h < 168 THEN 168 END AS INTEGER) AS bucket_hours,
       count(*) AS n_events, max(h) AS max_delay_hours
FROM d GROUP BY 1
