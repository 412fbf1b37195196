"""Structured Streaming versions of ingestion, rating upkeep, login audit and
request answering, with checkpointed progress so restarts neither repeat nor lose rows."""
