"""Readers with explicit schemas, table sinks and the shared work folder."""
