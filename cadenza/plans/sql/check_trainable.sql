-- Documents, documents of the kept length, and usable vectors among them.
WITH d AS (
  SELECT len(features) = 25822 AS right_len,
         len(features) = 25822
           AND len(list_filter(features, lambda x: x IS NOT NULL AND isfinite(x))) = 25822 AS usable
  FROM track_features
)
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE right_len) AS dim_rows,
       count(*) FILTER (WHERE usable) AS valid_rows,
       count(*) FILTER (WHERE usable) > 0 AS trainable
FROM d
