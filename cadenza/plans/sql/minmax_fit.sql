-- Per-position minimum and maximum over the usable vectors.
WITH v AS (
  SELECT features FROM track_features
  WHERE len(features) = 25822
    AND len(list_filter(features, lambda x: x IS NOT NULL AND isfinite(x))) = 25822
), cells AS (
  SELECT CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS pos, unnest(features) AS x FROM v
)
SELECT pos, min(x) AS min_value, max(x) AS max_value FROM cells GROUP BY pos
