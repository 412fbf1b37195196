-- Status of every request against the usable documents' exact names.
WITH usable AS (
  SELECT DISTINCT filename FROM track_features
  WHERE filename IS NOT NULL AND len(features) = 25822
    AND len(list_filter(features, lambda x: x IS NOT NULL AND isfinite(x))) = 25822
)
SELECT r.request_id, r.music_file AS seed,
       CASE WHEN r.music_file IS NULL OR r.music_file = '' THEN 'no_selection'
            WHEN u.filename IS NULL THEN 'no_recommendation'
            ELSE 'ok' END AS status
FROM track_requests r LEFT JOIN usable u ON r.music_file = u.filename
