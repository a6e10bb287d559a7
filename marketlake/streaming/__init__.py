"""Streaming jobs that publish to the order-item topic, ingest it, and incrementally update tables and reports."""
