"""Streaming jobs that process an export's files as they arrive."""
