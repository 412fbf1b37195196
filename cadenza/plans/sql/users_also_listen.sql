WITH choices AS (
  SELECT DISTINCT user_oid, music_file AS filename FROM track_requests
  WHERE music_file <> '' AND music_file IN (SELECT filename FROM track_features WHERE filename IS NOT NULL)
), links AS (
  SELECT a.filename, b.filename AS also_chosen, count(*) AS n_users
  FROM choices a JOIN choices b ON a.user_oid = b.user_oid AND a.filename <> b.filename
  GROUP BY ALL
)
SELECT filename, row_number() OVER (PARTITION BY filename ORDER BY n_users DESC, also_chosen) AS rank, also_chosen, n_users
FROM links
QUALIFY rank <= 10
