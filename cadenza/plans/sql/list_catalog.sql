-- Every stored file name, once per document.
SELECT _id.oid AS oid, filename
FROM track_features
WHERE filename IS NOT NULL
