-- The feature list as a vector, null when it is null or holds a null element.
SELECT _id.oid AS oid,
       CASE WHEN features IS NULL OR len(list_filter(features, lambda x: x IS NOT NULL)) < len(features)
            THEN NULL ELSE features END AS vector
FROM track_features
