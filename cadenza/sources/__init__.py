"""Table, document and audio-file sources and sinks."""
