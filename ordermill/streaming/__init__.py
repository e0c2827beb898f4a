"""Streaming versions of the batch loads. Each job returns a stream writer with no trigger set."""
