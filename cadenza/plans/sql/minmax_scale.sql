-- Usable vectors rescaled per position to [0, 1], 0.5 where the position is constant.
WITH v AS (
  SELECT _id.oid AS oid, features FROM track_features
  WHERE len(features) = 25822
    AND len(list_filter(features, lambda x: x IS NOT NULL AND isfinite(x))) = 25822
), cells AS (
  SELECT oid, generate_subscripts(features, 1) AS pos, unnest(features) AS x FROM v
), b AS (
  SELECT pos, min(x) AS lo, max(x) AS hi FROM cells GROUP BY pos
)
SELECT oid,
       list(CASE WHEN hi = lo THEN 0.5 ELSE (x - lo) / (hi - lo) END ORDER BY cells.pos) AS scaled
FROM cells JOIN b USING (pos)
GROUP BY oid
