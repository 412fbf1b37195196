-- The store read with the two declared fields.
SELECT features, filename FROM track_features
