"""Structured Streaming over file sources, with outputs that tolerate restarts and replayed micro-batches."""
