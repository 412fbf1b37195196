-- First failing check of every document, or null when it is usable.
WITH r AS (
  SELECT _id.oid AS oid, filename,
         CASE WHEN filename IS NULL THEN 'no_filename'
              WHEN features IS NULL THEN 'no_features'
              WHEN len(features) <> 25822 THEN 'wrong_length'
              WHEN len(list_filter(features, lambda x: x IS NOT NULL)) < len(features) THEN 'null_element'
              WHEN len(list_filter(features, lambda x: isfinite(x))) < len(features) THEN 'not_finite'
         END AS reason
  FROM track_features
)
SELECT oid, filename, reason IS NULL AS valid, reason FROM r
