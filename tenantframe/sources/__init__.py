"""Data sources and sinks: exports, generated tables, stored tables and scratch space."""
