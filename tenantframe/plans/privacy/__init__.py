"""Erasure and data residency."""
