"""Constraint enforcement and validation before publishing."""
