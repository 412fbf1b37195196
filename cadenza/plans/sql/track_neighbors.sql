-- Ten nearest other tracks of every track by Euclidean distance between
-- min-max scaled vectors; a track is its earliest-extracted usable document.
WITH v AS (
  SELECT _id.oid AS oid, filename, extracted_at, features FROM track_features
  WHERE len(features) = 25822
    AND len(list_filter(features, lambda x: x IS NOT NULL AND isfinite(x))) = 25822
), cells AS (
  SELECT oid, generate_subscripts(features, 1) AS pos, unnest(features) AS x FROM v
), b AS (
  SELECT pos, min(x) AS lo, max(x) AS hi FROM cells GROUP BY pos
), s AS (
  SELECT oid, list(CASE WHEN hi = lo THEN 0.5 ELSE (x - lo) / (hi - lo) END ORDER BY cells.pos) AS y
  FROM cells JOIN b USING (pos) GROUP BY oid
), reps AS (
  SELECT s.oid, v.filename, s.y FROM s JOIN (
    SELECT oid, filename, row_number() OVER (PARTITION BY filename ORDER BY extracted_at, oid) AS rn
    FROM v WHERE filename IS NOT NULL) v ON v.oid = s.oid AND v.rn = 1
), d AS (
  SELECT a.filename, b.filename AS neighbor, list_distance(a.y, b.y) AS distance
  FROM reps a JOIN reps b ON a.filename <> b.filename
), k AS (
  SELECT *, row_number() OVER (PARTITION BY filename ORDER BY distance, neighbor) AS rank FROM d
)
SELECT filename, CAST(rank AS INTEGER) AS rank, neighbor, distance FROM k WHERE rank <= 10
