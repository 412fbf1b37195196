-- Length of each stored vector, null for a null array.
SELECT _id.oid AS oid, CAST(len(features) AS INTEGER) AS feature_size
FROM track_features
