"""Data sources and sinks. Connection details and credentials are always supplied by the caller."""
