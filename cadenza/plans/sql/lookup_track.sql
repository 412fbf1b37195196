-- Stored vectors of each distinct requested name, matched exactly.
SELECT n.music_file, d._id.oid AS oid, d.features
FROM (SELECT DISTINCT music_file FROM track_requests WHERE music_file IS NOT NULL) n
JOIN track_features d ON d.filename = n.music_file
