-- Each valid rating with the earlier received ones of its user and track, and the track's latest earlier document.
WITH v AS (
  SELECT DISTINCT rating_id, user_oid, track_id, rating, rated_at, received_at FROM track_ratings
  WHERE user_oid IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5
), u AS (
  SELECT a.rating_id, count(*) AS n, avg(b.rating) AS mean FROM v a JOIN v b
  ON a.user_oid = b.user_oid AND b.received_at < a.rated_at AND a.rating_id <> b.rating_id GROUP BY ALL
), t AS (
  SELECT a.rating_id, count(*) AS n, avg(b.rating) AS mean FROM v a JOIN v b
  ON a.track_id = b.track_id AND b.received_at < a.rated_at AND a.rating_id <> b.rating_id GROUP BY ALL
), d AS (
  SELECT DISTINCT _id.oid AS oid, filename, extracted_at FROM track_features
  WHERE len(features) = 25822 AND len(list_filter(features, lambda x: isfinite(x))) = 25822
), f AS (
  SELECT rating_id, arg_max(oid, (extracted_at, oid)) AS oid FROM v JOIN d
  ON filename = lpad(track_id::VARCHAR, greatest(6, len(track_id::VARCHAR))::INTEGER, '0') || '.mp3' AND extracted_at < rated_at GROUP BY ALL
)
SELECT v.rating_id, v.user_oid, v.track_id, v.rating, v.rated_at, coalesce(u.n, 0) AS user_n, u.mean AS user_mean,
       coalesce(t.n, 0) AS track_n, t.mean AS track_mean, f.oid
FROM v LEFT JOIN u USING (rating_id) LEFT JOIN t USING (rating_id) LEFT JOIN f USING (rating_id)
