-- Object id of each document as a string.
SELECT _id.oid AS oid, filename FROM track_features
