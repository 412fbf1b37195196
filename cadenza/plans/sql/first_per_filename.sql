-- Earliest-extracted document per file name (ties to the smaller oid).
WITH r AS (
  SELECT filename, _id.oid AS oid, extracted_at,
         row_number() OVER (PARTITION BY filename ORDER BY extracted_at, _id.oid) AS rn,
         count(*) OVER (PARTITION BY filename) AS n_documents
  FROM track_features
  WHERE filename IS NOT NULL
)
SELECT filename, oid, extracted_at, n_documents FROM r WHERE rn = 1
