"""Batch processing of static site files."""
