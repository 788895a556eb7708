"""Streaming and incremental jobs that keep state between runs."""
