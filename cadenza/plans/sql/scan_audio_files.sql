-- Corpus files exactly one folder below the root.
WITH p AS (
  SELECT path, length, modification_time,
         string_split(substr(path, length('/srv/corpus/audio_lib/') + 1), '/') AS segs
  FROM audio_files
  WHERE starts_with(path, '/srv/corpus/audio_lib/')
)
SELECT path, segs[1] AS folder, segs[2] AS name, length, modification_time
FROM p WHERE len(segs) = 2
