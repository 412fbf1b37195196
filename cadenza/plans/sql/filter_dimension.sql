-- Documents whose vector has exactly 25,822 elements, values unchecked.
SELECT _id.oid AS oid, filename
FROM track_features
WHERE len(features) = 25822
