-- The store with every stored field.
SELECT _id, filename, audio_file, features, genre, extracted_at FROM track_features
