-- The store appended twice to an empty location.
SELECT _id, filename, audio_file, features, genre, extracted_at FROM track_features
UNION ALL
SELECT _id, filename, audio_file, features, genre, extracted_at FROM track_features
