"""Structured Streaming ingest of the export feed and incrementally kept reports."""
