"""Incremental and streaming ingestion of landed trip members."""
