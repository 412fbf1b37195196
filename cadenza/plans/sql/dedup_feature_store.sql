-- Latest extraction per file name (ties to the larger oid) and how many it replaces.
WITH r AS (
  SELECT filename, _id.oid AS oid, extracted_at,
         row_number() OVER (PARTITION BY filename ORDER BY extracted_at DESC, _id.oid DESC) AS rn,
         count(*) OVER (PARTITION BY filename) - 1 AS n_replaced
  FROM track_features
  WHERE filename IS NOT NULL
)
SELECT filename, oid, extracted_at, n_replaced FROM r WHERE rn = 1
