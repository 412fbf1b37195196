-- Depth, folder and name below the root, and the rebuilt path for depth 2.
WITH p AS (
  SELECT path,
         CASE WHEN starts_with(path, '/srv/corpus/audio_lib/')
              THEN string_split(substr(path, length('/srv/corpus/audio_lib/') + 1), '/') END AS segs
  FROM audio_files
)
SELECT path, CAST(len(segs) AS INTEGER) AS depth,
       CASE WHEN len(segs) >= 2 THEN segs[1] END AS folder,
       string_split(path, '/')[-1] AS name,
       CASE WHEN len(segs) = 2 THEN '/srv/corpus/audio_lib/' || segs[1] || '/' || segs[2] END AS rebuilt
FROM p
