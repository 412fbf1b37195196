-- Vectors of documents of the kept length with no null element.
SELECT _id.oid AS oid, features AS vector
FROM track_features
WHERE len(features) = 25822 AND len(list_filter(features, lambda x: x IS NOT NULL)) = 25822
