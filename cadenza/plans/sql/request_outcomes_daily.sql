-- Per UTC day: requests, distinct users and the number with each status.
WITH usable AS (
  SELECT DISTINCT filename FROM track_features
  WHERE filename IS NOT NULL AND len(features) = 25822
    AND len(list_filter(features, lambda x: x IS NOT NULL AND isfinite(x))) = 25822
), s AS (
  SELECT r.request_id, r.user_oid, r.requested_at,
         CASE WHEN r.music_file IS NULL OR r.music_file = '' THEN 'no_selection'
              WHEN u.filename IS NULL THEN 'no_recommendation' ELSE 'ok' END AS status
  FROM track_requests r LEFT JOIN usable u ON r.music_file = u.filename
)
SELECT CAST(requested_at AS DATE) AS day, count(*) AS n_requests, count(DISTINCT user_oid) AS n_users,
       count(*) FILTER (WHERE status = 'ok') AS n_ok,
       count(*) FILTER (WHERE status = 'no_selection') AS n_no_selection,
       count(*) FILTER (WHERE status = 'no_recommendation') AS n_no_recommendation
FROM s GROUP BY 1
