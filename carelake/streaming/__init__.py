"""Streaming ingestion: landed delivery files processed as they arrive."""
