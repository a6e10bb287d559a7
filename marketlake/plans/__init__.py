"""Batch jobs that populate the lake: sources to bronze, bronze to silver, and silver to published reports."""
