-- Whether each path ends in '.mp3', case-sensitively.
SELECT path, ends_with(path, '.mp3') AS matches FROM audio_files
