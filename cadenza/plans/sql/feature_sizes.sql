-- Distinct vector lengths and the number of documents of each.
SELECT CAST(len(features) AS INTEGER) AS feature_size, count(*) AS n
FROM track_features
GROUP BY 1
